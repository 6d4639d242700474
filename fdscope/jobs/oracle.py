"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL states.

Each statement runs over the same tables registered as views under their
names; the constants live beside the jobs they describe.
"""

from . import cleaning, evidence

ORACLE_SQL: dict[str, str] = {
    "fd_violating_groups": evidence.SENSORS_WITH_SEVERAL_LOCATIONS_SQL,
    "pair_frequencies": evidence.LOCATION_LONGITUDE_COUNTS_SQL,
    "conditional_distribution": evidence.LONGITUDE_SHARES_SQL,
    "delta_group_ranges": evidence.LATITUDE_RANGES_SQL,
    "distinct_rows": cleaning.DISTINCT_READINGS_SQL,
    "dedupe_by_row_number": cleaning.ONE_ROW_PER_ROW_NUMBER_SQL,
    "limit_rows": cleaning.FIRST_200_READINGS_SQL,
    "drop_index_column": cleaning.READINGS_WITHOUT_ROW_NUMBER_SQL,
    "drop_incomplete_rows": cleaning.COMPLETE_READINGS_SQL,
    "tag_month": cleaning.MARCH_FILE_TAGGED_SQL,
    "late_rows_report": cleaning.LATE_ROWS_PER_FILE_SQL,
    "fill_missing_positions": cleaning.POSITIONS_FILLED_SQL,
}
