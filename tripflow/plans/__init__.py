"""Query plans: the OD table, the region report and the analyses built on them.

Query functions named after a result take ``(spark, root)``, where ``root`` is
a folder of Parquet tables (``gps_feed``, ``meter_feed``, ``zones``), and
return a DataFrame.
"""
