"""Reference SQL (DuckDB dialect) for reports whose result plain SQL can state.

Each ``<name>.sql`` file beside this module computes the named report over the
input tables registered as views under their own names (pings, main_summary,
search_log, cipher_key, ping_lines). The tests run them in DuckDB and compare
with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


# Queries whose results hold maps, arrays or structs. Engines return such values in
# different shapes (DuckDB maps as key and value lists, Spark maps as dicts), so only a
# comparison that understands nesting can match them; the tests use one.
NESTED_OUTPUTS = frozenset({"addon_combinations", "usage_client_day", "agg_map_sum", "cohort_usage_window", "select_since"})


def reference_sql(include_nested: bool = True) -> dict[str, str]:
    return {
        p.stem: p.read_text()
        for p in sorted(HERE.glob("*.sql"))
        if include_nested or p.stem not in NESTED_OUTPUTS
    }
