"""Input selection, backtests and verdicts against plain least squares, DuckDB and their laws."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from urlscope.operators.selection import forward_selection
from urlscope.sources.tables import read_table, url_records


def _r2(x: np.ndarray, y: np.ndarray) -> float:
    x = np.column_stack([np.ones(len(y)), x])
    rest = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return 1 - rest @ rest / ((y - y.mean()) @ (y - y.mean()))


def test_selection_takes_earlier_of_equals_and_copes_with_constants(spark):
    rows = spark.range(40).select((F.col("id") % 2).alias("y"), F.lit(3).alias("flat"), (F.col("id") % 2 * 5).alias("a"),
                                  (F.col("id") % 2 * -7 + 1).alias("b"))
    chosen = forward_selection(rows, ["flat", "a", "b"], "y", 3)
    assert [name for name, _ in chosen] == ["a", "flat", "b"] and all(abs(r2 - 1) < 1e-9 for _, r2 in chosen)


KNOWN_SQL = r"""
WITH s AS (SELECT regexp_replace(url, '^\s+|\s+$', '', 'g') AS url, count(DISTINCT submission_id) AS n_submissions
           FROM url_submissions GROUP BY 1),
a AS (SELECT URL AS u, arg_max(new_label, (updated_at, update_id)) AS verdict FROM label_updates GROUP BY 1),
r AS (SELECT URL AS u, arg_max(label, (captured_at, FILENAME)) AS verdict FROM url_records GROUP BY 1)
SELECT url, coalesce(a.verdict, r.verdict) AS verdict,
       CASE WHEN a.u IS NOT NULL THEN 'analyst' WHEN r.u IS NOT NULL THEN 'record' ELSE 'model' END AS basis, n_submissions
FROM s LEFT JOIN a ON a.u = s.url LEFT JOIN r ON r.u = s.url
"""
