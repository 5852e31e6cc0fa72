"""tablehealth: health checks for Spark tables.

Given a DataFrame (or a catalog table), its key columns, and optionally an
update-date column and a scope, the checks find duplicate and NULL keys,
measure column completeness, profile numeric ranges and key skew, and flag a
latest load that is much smaller than the ones before it. Every check is a
lazy plan of Spark's own expressions returning a typed DataFrame; the suite
shares three scans of the table and returns one report row per check.
"""

from tablehealth.plans.check import check_table
from tablehealth.plans.suite import CHECK_NAMES, quality_report, run_checks
from tablehealth.spec import (
    EmptyScopeError,
    HealthError,
    SchemaMismatchError,
    TableSpec,
    UnresolvedColumnError,
)

__all__ = [
    "CHECK_NAMES",
    "EmptyScopeError",
    "HealthError",
    "SchemaMismatchError",
    "TableSpec",
    "UnresolvedColumnError",
    "check_table",
    "quality_report",
    "run_checks",
]
