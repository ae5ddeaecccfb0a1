"""Reports on a company's salary, department and manager history tables.

A history row is *current* if its validity period includes the as-of date. A *pair* is one
assignment joined to one salary record of the same employee. Rows are not deduplicated unless a
job says otherwise, and means are rounded once, half away from zero.
"""

from datetime import date

# Default as-of date for reports.
REPORT_DATE = date(2020, 6, 30)
