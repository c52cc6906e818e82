-- Derived vendor ticker of each price symbol against the stored one.
SELECT symbol, symbol || '.NS' AS ticker, vendor_ticker, (symbol || '.NS') = vendor_ticker AS agrees
FROM universe WHERE in_prices
