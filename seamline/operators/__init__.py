"""DataFrame-to-DataFrame transformations.

Only logs and readings are large, and they may be heavily skewed by mine, machine or date. Operators
therefore reduce them to daily totals, using map-side partial aggregation, before any join or
window. A window partition for one mine or machine then has at most a few rows per calendar day.

``keys`` lists the grouping columns that identify a series: empty for company-wide results, ``("mine_id",)``
for one series per mine, and so on.
"""
