"""skytrace: Spark jobs over aircraft position reports.

The library decodes captured feed polls, saved traffic pages, live topic
messages and archived snapshots into typed DataFrames, tags airspace and
descent alerts, answers live-dashboard queries, and builds daily and weekly
traffic reports.  Every transform is a plain ``DataFrame -> DataFrame``
function so that batch jobs and Structured Streaming queries share one
definition.
"""

__version__ = "0.1.0"
