"""Query plans over a folder of stored and landed tables.

Each function takes ``(spark, root, ...)``, reads the tables it needs from
``root`` with explicit schemas and returns the result DataFrame lazily.
"""
