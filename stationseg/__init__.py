"""stationseg: customer segmentation and station profiling for fuel-card data on Spark.

From a table of per-(station, member) purchase statistics the package finds
four customer segments (regulars, commuters, full-tank buyers and weekend
customers), scores members at scale with Spark MLlib models or rule
scorers, and builds a monthly report of each station's segment shares,
all-station median benchmarks, district code and sales figures. It also
validates its inputs, profiles districts and processes the raw card
approval feed, in batch and as a stream.
"""

__version__ = "0.1.0"
