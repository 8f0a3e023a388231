"""worksite: project and resource planning on Spark.

Tables of projects, subprojects, staff, skills, machines, bookings, absences and
outages are read as Spark DataFrames.  Every operator is a set-oriented
DataFrame transformation, so one job answers the question for all projects,
people and machines at once.

Layout:
    sources/    raw schemas, readers, snapshot writers and SQL views
    functions/  column expressions: strict date parsing, interval overlap
    operators/  DataFrame -> DataFrame building blocks (feeds, integrity,
                machines, staff, schedule, graph, reports, changes)
    plans/      jobs taking (spark, data_dir): read tables, run operators,
                write side outputs, return the result
    streaming/  Structured Streaming jobs over the absence and outage feeds
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
