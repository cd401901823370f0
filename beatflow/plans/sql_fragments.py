"""DuckDB SQL fragments that restate the parsing, validation, split and
scoring rules, so each deterministic job's result can also be stated as one
SQL query over the same tables. Tests compare each job with its SQL."""

from __future__ import annotations

# Characters stripped around each field: space, tab, CR, LF.
SQL_FIELD_WHITESPACE = "' ' || chr(9) || chr(13) || chr(10)"

# The numeric-field pattern of beatflow.functions.fields, as an RE2 full match.
SQL_NUMERIC_PATTERN = "'[+-]?(?:(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))'"


def sql_bucket(salt: str, key: str, modulus: int) -> str:
    return f"CAST(('0x' || substr(md5('{salt}:' || {key}), 1, 8))::BIGINT % {modulus} AS INTEGER)"


def sql_parsed_lines(table: str, width: int, labelled: bool) -> str:
    """CTEs ``_f``, ``_p``, ``_q``, ``parsed``: every row of ``table`` with
    ``reject_reason``, ``vals`` (float samples) and ``lab`` (double label)."""
    n = width + 1 if labelled else width
    label_rule = (
        "WHEN lab IS NULL OR NOT (lab IN (0, 1, 2, 3, 4)) THEN 'bad_label' " if labelled else ""
    )
    label_expr = (
        f"CASE WHEN regexp_full_match(t[{n}], {SQL_NUMERIC_PATTERN}) THEN TRY_CAST(t[{n}] AS DOUBLE) END"
        if labelled
        else "CAST(NULL AS DOUBLE)"
    )
    return f"""
_f AS (
  SELECT *, list_transform(string_split(line, ','), lambda x: trim(x, {SQL_FIELD_WHITESPACE})) AS t
  FROM {table}),
_p AS (
  SELECT *, len(t) AS nf,
         list_transform(t[1:{width}], lambda x: TRY_CAST(x AS FLOAT)) AS vals,
         len(list_filter(t[1:{width}], lambda x: NOT regexp_full_match(x, {SQL_NUMERIC_PATTERN}))) > 0 AS not_num,
         {label_expr} AS lab
  FROM _f),
_q AS (
  SELECT *, len(list_filter(vals, lambda x: isnan(x) OR isinf(x))) > 0 AS not_fin FROM _p),
parsed AS (
  SELECT *, CASE WHEN nf <> {n} THEN 'wrong_width' WHEN not_num THEN 'not_numeric'
                 WHEN not_fin THEN 'not_finite' {label_rule}END AS reject_reason
  FROM _q)"""


SQL_BEAT_REASON = """CASE WHEN signal IS NULL OR len(signal) <> 187 THEN 'wrong_width'
       WHEN len(list_filter(signal, lambda x: x IS NULL)) > 0 THEN 'not_numeric'
       WHEN len(list_filter(signal, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
       WHEN label IS NULL OR NOT (label IN (0, 1, 2, 3, 4)) THEN 'bad_label' END"""

# Valid beats, one row per beat.
SQL_VALID_BEATS = f"""
valid AS (
  SELECT DISTINCT ON (beat_id) beat_id, record_id, label, signal
  FROM beat_signals WHERE ({SQL_BEAT_REASON}) IS NULL)"""

SQL_IS_TEST = f"{sql_bucket('split', 'beat_id', 100)} >= 90"
SQL_IS_VALIDATION = f"{sql_bucket('valid', 'beat_id', 100)} >= 80"


def sql_scored(model_id: int | None, rows: str, source: str = "valid", key: str = "beat_id") -> str:
    """CTEs ending in ``scored(model_id, {key}, label, prediction)``: rows of
    ``source`` (with ``signal`` and ``label``) restricted to ``rows`` (a SQL
    predicate) and scored under one model, or all models when ``model_id`` is
    None. A linear model's scores come from layer 1; a perceptron's hidden
    values from layer 1 and its scores from layer 2."""
    which = "TRUE" if model_id is None else f"model_id = {model_id}"
    return f"""
_units AS (
  SELECT DISTINCT model_id, family, layer, unit, bias, weights FROM beat_models WHERE {which}),
_rows AS (SELECT * FROM {source} WHERE {rows}),
_l1 AS (
  SELECT r.{key}, u.model_id, u.family, u.unit,
         list_sum(list_transform(range(1, len(r.signal) + 1), lambda i: r.signal[i]::DOUBLE * u.weights[i])) + u.bias AS s
  FROM _rows r JOIN _units u ON u.layer = 1),
_hidden AS (
  SELECT {key}, model_id, list(1.0 / (1.0 + exp(-s)) ORDER BY unit) AS h
  FROM _l1 WHERE family = 'mlp' GROUP BY {key}, model_id),
_l2 AS (
  SELECT h.{key}, u.model_id, u.unit,
         list_sum(list_transform(range(1, len(h.h) + 1), lambda i: h.h[i] * u.weights[i])) + u.bias AS s
  FROM _hidden h JOIN _units u ON u.model_id = h.model_id AND u.layer = 2),
_out AS (
  SELECT {key}, model_id, unit, s FROM _l1 WHERE family <> 'mlp'
  UNION ALL SELECT {key}, model_id, unit, s FROM _l2),
_pred AS (
  SELECT {key}, model_id, CAST(first(unit ORDER BY s DESC, unit) AS DOUBLE) AS prediction
  FROM _out GROUP BY {key}, model_id),
scored AS (
  SELECT p.model_id, p.{key}, CAST(r.label AS DOUBLE) AS label, p.prediction
  FROM _pred p JOIN _rows r USING ({key}))"""


def sql_scores(cells: str, by: str = "") -> str:
    """``(by..., n, accuracy, weighted_f1)`` from a cells relation ``(by..., label, prediction, n)``."""
    g = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    return f"""
_cls AS (
  SELECT {g}label AS c, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp, sum(n) AS support, 0 AS predicted
  FROM {cells} GROUP BY {g}label
  UNION ALL SELECT {g}prediction AS c, 0, 0, sum(n) FROM {cells} GROUP BY {g}prediction),
_stats AS (
  SELECT {g}c, sum(tp) AS tp, sum(support) AS support, sum(predicted) AS predicted FROM _cls GROUP BY {g}c),
metric AS (
  SELECT {g}CAST(sum(support) AS BIGINT) AS n, sum(tp) / sum(support) AS accuracy,
         list_sum(list(CASE WHEN support > 0 THEN support * 2.0 * tp / (support + predicted) ELSE 0.0 END ORDER BY c))
           / sum(support) AS weighted_f1
  FROM _stats {grp})"""
