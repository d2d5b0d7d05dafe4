"""staymart: a Spark-native data mart for short-term rental markets.

Loads listing snapshots, daily availability calendars and free-text guest review
dumps for any number of cities, reassembles and scores the reviews as distributed
Spark jobs, and builds a star schema (room types, neighbourhoods, dates, price
bands and an aggregated fact table) plus the market analytics built on top of it.

Every job is a DataFrame-in, DataFrame-out function; reading and writing happen at
the edges (``staymart.sources`` and ``staymart.plans.warehouse``).
"""

__version__ = "0.1.0"
