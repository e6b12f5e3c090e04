"""tenantmap: lineage graph, change tracking and crawl bookkeeping for a BI tenant, on Spark.

The library turns catalog metadata of a BI tenant (workspaces, members, dataflows,
datasets, data sources, reports, dashboards and tiles) into a lineage node table and its
edges, exports it as CSV and diagram-import text, keeps dated node exports, and reports
what changed between exports, in batch or incrementally with Structured Streaming.

Every function takes and returns Spark DataFrames; all heavy work runs as Spark jobs.
"""

__version__ = "0.1.0"
