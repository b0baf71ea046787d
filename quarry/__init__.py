"""quarry: configuration-driven table extracts as Spark jobs.

A job specification names a source (a qualifier for its tables), an extract
mode, an output format and a list of table entries, each with a Spark SQL
select list and a date expression.  For one run timestamp, quarry filters,
projects, stamps and writes each table into a run folder, records row counts
in a summary manifest and packages the run for delivery.
"""

from quarry.spec import SourceSpec, SpecError, TableSpec
from quarry.functions.runs import RunContext

__all__ = ["RunContext", "SourceSpec", "SpecError", "TableSpec"]
