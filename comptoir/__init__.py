"""comptoir: a Spark-native sales-analytics build.

Landed sales lines and exchange-rate responses are refined through three layers:
bronze (raw text with lineage), silver (typed, cleaned, deduplicated) and gold
(a star schema of customers, products, dates and sales), checked by data-quality
rules and reported on by revenue, period, country and price segment.

Every step is a DataFrame-to-DataFrame function, so Catalyst plans the whole
chain and nothing passes through the Spark driver.
"""

__version__ = "0.1.0"
