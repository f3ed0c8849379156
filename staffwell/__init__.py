"""staffwell: a PySpark engine for nursing-facility staffing data.

Bronze CSV landing with lineage, validation and quarantine, conformed silver
tables, a facility-month gold star schema, and the staffing questions asked
of it, all as DataFrame functions that run on any Spark cluster.
"""

__version__ = "0.1.0"
