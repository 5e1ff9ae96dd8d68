"""cragpulse: occupancy time series of climbing gyms on Spark.

The library turns landed vendor responses and weather lookups into readings,
loads the stored reading history, repairs series onto a regular 20-minute grid,
answers daily-curve and weekday-profile questions, and forecasts the next slot
with gradient-boosted trees. Every operator is a DataFrame transformation, so
Catalyst plans the work and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
