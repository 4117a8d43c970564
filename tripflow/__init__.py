"""tripflow: taxi origin-destination analytics on Spark DataFrames.

Raw GPS and taximeter text feeds are cleaned into typed tables, each metered
trip is located at both ends by matching it in time against the same
vehicle's GPS track, and the resulting origin-destination (OD) table is
sliced by region, day and hour band or summarised further.
"""

__version__ = "0.1.0"
