"""Housing-affordability analytics on Spark.

Landed provider payloads and files (monthly series, labour statistics, annual
survey estimates, ZIP-level asking rents and a market tracker) become validated
raw tables, typed staging views and four monthly marts per market: metrics,
rent burden, supply and demand, and a composite affordability index.  Every
step is a DataFrame transformation, so Catalyst plans it and the work scales
with the number of markets, ZIPs, regions and landings.
"""

__version__ = "0.1.0"
