"""ledgerweave: consolidate investment-account statements into one star schema with Spark.

Raw statement lines from many providers are checked against header contracts, typed,
normalised, classified into trade and cash ledgers, matched to an asset master by fuzzy
name similarity and published as dimensions, facts and daily totals.
"""

__version__ = "0.1.0"
