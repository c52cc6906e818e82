-- Whole-row distinct of the stored headline table.
SELECT DISTINCT date_text, finbert_sentiment, combined_titles FROM sentiment_history
