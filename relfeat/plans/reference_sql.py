"""Reference SQL (DuckDB dialect) for the jobs, over views named after the tables.

Each constant states in plain SQL what one job returns, so tests can compare
the Spark plan with an independent engine. Statements over many tables or
columns are generated from the declared schemas.
"""

from __future__ import annotations

from relfeat.plans.schemas import TABLE_SCHEMAS, columns_of

ALL = list(TABLE_SCHEMAS)
FEATURE = ["application_train", "bureau", "bureau_balance", "previous_application",
           "pos_cash_balance", "credit_card_balance", "installments_payments"]
NUMERIC = ("bigint", "int", "double")


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _s(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


LABEL_DISTRIBUTION_SQL = """
SELECT TARGET, count(*) AS count FROM application_train
WHERE TARGET IS NOT NULL GROUP BY TARGET ORDER BY TARGET
"""

SPLIT_LABEL_SQL = "SELECT SK_ID_CURR, TARGET FROM application_train"

GROUP_COUNT_SQL = """
SELECT SK_ID_CURR, count(SK_ID_PREV) AS count_prev_per_curr
FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""

GROUP_MEAN_SQL = "SELECT SK_ID_PREV, " + ", ".join(
    f"avg({_q(c)})::double AS {_q(c)}" for c, t in columns_of("credit_card_balance")
    if t in NUMERIC and c not in ("SK_ID_PREV", "SK_ID_CURR")
) + " FROM credit_card_balance WHERE SK_ID_PREV IS NOT NULL GROUP BY SK_ID_PREV"

ATTACH_GROUP_COUNT_SQL = """
SELECT b.SK_ID_BUREAU, b.MONTHS_BALANCE, b.STATUS, c.n AS bureau_bal_count
FROM bureau_balance b LEFT JOIN (
  SELECT SK_ID_BUREAU, count(MONTHS_BALANCE) AS n FROM bureau_balance
  WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU) c
ON b.SK_ID_BUREAU = c.SK_ID_BUREAU
"""

PREFIX_COLUMNS_SQL = "SELECT " + ", ".join(
    c if c == "SK_ID_CURR" else f"{c} AS inst_pay_{c}"
    for c, _ in columns_of("installments_payments")) + " FROM installments_payments"

KEY_LOOKUP_SQL = """
SELECT b.SK_ID_BUREAU, b.SK_ID_CURR, a.AMT_INCOME_TOTAL
FROM bureau b LEFT JOIN (
  SELECT SK_ID_CURR, AMT_INCOME_TOTAL FROM application_train
  UNION ALL SELECT SK_ID_CURR, AMT_INCOME_TOTAL FROM application_test) a
ON b.SK_ID_CURR = a.SK_ID_CURR
"""

INSTALLMENTS_ROLLUP_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"avg({c})::double AS inst_pay_{c}" for c, _ in columns_of("installments_payments")
    if c not in ("SK_ID_CURR", "SK_ID_PREV")
) + (", count(SK_ID_PREV)::double AS inst_pay_count_prev_per_curr"
     " FROM installments_payments WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR")

LEFT_JOIN_ROLLUP_SQL = ("SELECT a.*, " + ", ".join(
    f"r.inst_pay_{c}" for c, _ in columns_of("installments_payments")
    if c not in ("SK_ID_CURR", "SK_ID_PREV")) + ", r.inst_pay_count_prev_per_curr"
    " FROM application_train a LEFT JOIN (" + INSTALLMENTS_ROLLUP_SQL +
    ") r ON a.SK_ID_CURR = r.SK_ID_CURR")

# Status values of the monthly bureau rows.
BUREAU_STATUS_VALUES = ["0", "1", "2", "3", "4", "5", "C", "X"]

BUREAU_BALANCE_ROLLUP_SQL = "SELECT SK_ID_BUREAU, " + ", ".join(
    f"avg((STATUS IS NOT DISTINCT FROM {_s(v)})::int)::double"
    f" AS avg_bureau_bal_bureau_bal_status__{v}" for v in BUREAU_STATUS_VALUES
) + (", count(MONTHS_BALANCE)::double AS avg_bureau_bal_bureau_bal_count"
     " FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU")

DROP_COLUMNS_SQL = ("SELECT SK_ID_PREV, SK_ID_CURR, CNT_INSTALMENT, CNT_INSTALMENT_FUTURE,"
                    " SK_DPD, SK_DPD_DEF FROM pos_cash_balance")

HEAD_ROWS_SQL = "SELECT * FROM installments_payments LIMIT 1000"


def _first_appearance_codes(table: str) -> tuple[str, list[str]]:
    """A CTE numbering rows in scan order and one dictionary CTE per text column."""
    texts = [c for c, t in columns_of(table) if t == "string"]
    ctes = [f"t AS (SELECT *, row_number() OVER () AS _rn FROM {table})"]
    for i, c in enumerate(texts):
        ctes.append(
            f"d{i} AS (SELECT v, row_number() OVER (ORDER BY f) - 1 AS code FROM ("
            f"SELECT {_q(c)} AS v, min(_rn) AS f FROM t WHERE {_q(c)} IS NOT NULL GROUP BY 1))")
    return "WITH " + ",\n".join(ctes), texts


def _factorize_sql(table: str) -> str:
    head, texts = _first_appearance_codes(table)
    idx = {c: i for i, c in enumerate(texts)}
    sel, joins = [], []
    for c, t in columns_of(table):
        if c in idx:
            i = idx[c]
            sel.append(f"coalesce(d{i}.code, -1)::bigint AS {_q(c)}")
            joins.append(f"LEFT JOIN d{i} ON t.{_q(c)} = d{i}.v")
        else:
            sel.append(f"t.{_q(c)}")
    return head + "\nSELECT " + ", ".join(sel) + " FROM t " + " ".join(joins)


FACTORIZE_SQL = _factorize_sql("previous_application")


def _dictionary_sql(table: str) -> str:
    texts = [c for c, t in columns_of(table) if t == "string"]
    parts = [
        f"SELECT {_s(c)} AS column_name, v AS value,"
        f" (row_number() OVER (ORDER BY f) - 1)::bigint AS code FROM ("
        f"SELECT {_q(c)} AS v, min(_rn) AS f FROM t WHERE {_q(c)} IS NOT NULL GROUP BY 1)"
        for c in texts]
    return (f"WITH t AS (SELECT *, row_number() OVER () AS _rn FROM {table})\n"
            + _union(parts))


CATEGORY_DICTIONARY_SQL = _dictionary_sql("application_train")


def _int_type(lo: str, hi: str) -> str:
    return (f"CASE WHEN {lo} > -128 AND {hi} < 127 THEN 'tinyint'"
            f" WHEN {lo} > -32768 AND {hi} < 32767 THEN 'smallint'"
            f" WHEN {lo} > -2147483648 AND {hi} < 2147483647 THEN 'int' ELSE 'bigint' END")


def _float_tier(lo: str, hi: str) -> str:
    return (f"CASE WHEN {lo} > -65504.0 AND {hi} < 65504.0 THEN 'half'"
            f" WHEN {lo} > -3.4028234663852886e38 AND {hi} < 3.4028234663852886e38"
            f" THEN 'float' ELSE 'double' END")


NARROW_INTEGERS_SQL = _union([
    f"SELECT {_s(t)} AS table_name, {_s(c)} AS column_name, min({_q(c)})::bigint AS min_value,"
    f" max({_q(c)})::bigint AS max_value, {_int_type(f'min({_q(c)})', f'max({_q(c)})')}"
    f" AS narrow_type FROM {t}"
    for t in ALL for c, ty in columns_of(t) if ty in ("bigint", "int")])

COLUMN_RANGES_SQL = _union([
    f"SELECT {_s(t)} AS table_name, {_s(c)} AS column_name, min({_q(c)})::double AS min_value,"
    f" max({_q(c)})::double AS max_value FROM {t}"
    for t in ALL for c, ty in columns_of(t) if ty in NUMERIC])

COMPACT_DATASET_SQL = _union([
    f"SELECT {_s(t)} AS table_name, {_s(c)} AS column_name, {_s(ty)} AS source_type, "
    + (_int_type(f"min({_q(c)})", f"max({_q(c)})") if ty != "double"
       else _float_tier(f"min({_q(c)})", f"max({_q(c)})"))
    + f" AS narrow_type FROM {t}"
    for t in ALL for c, ty in columns_of(t) if ty in NUMERIC])

TABLE_SHAPE_SQL = _union([
    f"SELECT {_s(t)} AS table_name, count(*) AS rows, {len(columns_of(t))}::int AS columns FROM {t}"
    for t in ALL])

SELECT_BY_TYPE_SQL = _union([
    f"SELECT {_s(t)} AS table_name, {_s(c)} AS column_name, {i + 1}::int AS position,"
    f" {'true' if ty == 'string' else 'false'} AS is_text"
    for t in ALL for i, (c, ty) in enumerate(columns_of(t))])

NULL_PROFILE_SQL = _union([
    f"SELECT {_s(t)} AS table_name, {_s(c)} AS column_name, count(*) AS rows,"
    f" count(*) - count({_q(c)}) AS nulls,"
    f" (count(*) - count({_q(c)}))::double / count(*) AS null_share FROM {t}"
    for t in ALL for c, _ in columns_of(t)])

DUPLICATE_ROWS_REPORT_SQL = _union([
    f"SELECT {_s(t)} AS table_name, (SELECT count(*) FROM {t}) AS rows,"
    f" (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,"
    f" (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))"
    f" AS repeated_rows"
    for t in ALL])

TEXT_VOCABULARY_SQL = _union([
    f"SELECT {_s(t)} AS table_name, {_s(c)} AS column_name, {_q(c)} AS value, count(*) AS rows"
    f" FROM {t} WHERE {_q(c)} IS NOT NULL GROUP BY {_q(c)}"
    for t in FEATURE for c, ty in columns_of(t) if ty == "string"])

INDICATOR_NAME_COLLISIONS_SQL = (
    "SELECT table_name, column_name, lower(value) AS folded, count(*) AS variants FROM ("
    + TEXT_VOCABULARY_SQL + ") GROUP BY 1, 2, 3 HAVING count(*) >= 2")

HOT_KEY_REPORT_SQL = _union([
    f"SELECT * FROM (SELECT {_s(t)} AS table_name, {_s(c)} AS column_name,"
    f" (row_number() OVER (ORDER BY count(*) DESC, {_q(c)}))::int AS rank,"
    f" {_q(c)} AS key_value, count(*) AS rows,"
    f" count(*)::double / (SELECT count(*) FROM {t}) AS share"
    f" FROM {t} WHERE {_q(c)} IS NOT NULL GROUP BY {_q(c)}) WHERE rank <= 10"
    for t in FEATURE for c, _ in columns_of(t)
    if c in ("SK_ID_CURR", "SK_ID_PREV", "SK_ID_BUREAU")])

_DESC_FILE = {"application_train": "application_{train|test}.csv",
              "application_test": "application_{train|test}.csv",
              "pos_cash_balance": "POS_CASH_balance.csv"}

DATA_DICTIONARY_SQL = (
    "WITH cols AS (" + _union([
        f"SELECT {_s(t)} AS table_name, {_s(_DESC_FILE.get(t, t + '.csv'))} AS f,"
        f" {_s(c)} AS column_name, {_s(ty)} AS data_type"
        for t in ALL[:-1] for c, ty in columns_of(t)]) + "),\n"
    "best AS (SELECT TABLE_NAME AS f, lower(trim(COLUMN_NAME)) AS n,"
    " arg_min(trim(DESCRIPTION), DESC_ID) AS description FROM column_descriptions GROUP BY 1, 2)\n"
    "SELECT c.table_name, c.column_name, c.data_type, b.description FROM cols c"
    " LEFT JOIN best b ON c.f = b.f AND lower(c.column_name) = b.n")

_APPS = ("SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test")


def _integrity(child: str, column: str, parent_sql: str, parent_name: str) -> str:
    return (
        f"SELECT '{child}.{column}->{parent_name}' AS link, count(*) AS child_rows,"
        f" count(*) FILTER (WHERE c.{column} IS NULL) AS null_rows,"
        f" count(*) FILTER (WHERE c.{column} IS NOT NULL AND p.k IS NULL) AS orphan_rows,"
        f" count(DISTINCT c.{column}) FILTER (WHERE c.{column} IS NOT NULL AND p.k IS NULL)"
        f" AS orphan_keys FROM {child} c LEFT JOIN (SELECT DISTINCT k FROM ({parent_sql}) s(k)) p"
        f" ON c.{column} = p.k")


KEY_INTEGRITY_REPORT_SQL = _union(
    [_integrity(t, "SK_ID_CURR", _APPS, "application")
     for t in ("bureau", "previous_application", "pos_cash_balance", "credit_card_balance",
               "installments_payments")]
    + [_integrity("bureau_balance", "SK_ID_BUREAU", "SELECT SK_ID_BUREAU FROM bureau", "bureau")]
    + [_integrity(t, "SK_ID_PREV", "SELECT SK_ID_PREV FROM previous_application",
                  "previous_application")
       for t in ("pos_cash_balance", "credit_card_balance", "installments_payments")])

APPLICANT_CHILD_COUNTS_SQL = """
WITH ids AS (
  SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
  UNION SELECT SK_ID_CURR FROM bureau UNION SELECT SK_ID_CURR FROM previous_application
  UNION SELECT SK_ID_CURR FROM pos_cash_balance UNION SELECT SK_ID_CURR FROM credit_card_balance
  UNION SELECT SK_ID_CURR FROM installments_payments),
apps AS (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test),
b AS (SELECT SK_ID_CURR, count(*) AS n FROM bureau GROUP BY 1),
bb AS (SELECT k.SK_ID_CURR, count(*) AS n FROM bureau_balance x
       JOIN (SELECT DISTINCT SK_ID_CURR, SK_ID_BUREAU FROM bureau) k ON x.SK_ID_BUREAU = k.SK_ID_BUREAU
       GROUP BY 1),
p AS (SELECT SK_ID_CURR, count(*) AS n FROM previous_application GROUP BY 1),
pc AS (SELECT SK_ID_CURR, count(*) AS n FROM pos_cash_balance GROUP BY 1),
cc AS (SELECT SK_ID_CURR, count(*) AS n FROM credit_card_balance GROUP BY 1),
ip AS (SELECT SK_ID_CURR, count(*) AS n FROM installments_payments GROUP BY 1),
dl AS (SELECT SK_ID_CURR, count(DISTINCT SK_ID_PREV) AS n FROM (
         SELECT SK_ID_CURR, SK_ID_PREV FROM pos_cash_balance
         UNION ALL SELECT SK_ID_CURR, SK_ID_PREV FROM credit_card_balance
         UNION ALL SELECT SK_ID_CURR, SK_ID_PREV FROM installments_payments) GROUP BY 1)
SELECT i.SK_ID_CURR, a.SK_ID_CURR IS NOT NULL AS in_application,
  coalesce(b.n, 0) AS bureau_rows, coalesce(bb.n, 0) AS bureau_balance_rows,
  coalesce(p.n, 0) AS previous_rows, coalesce(pc.n, 0) AS pos_rows,
  coalesce(cc.n, 0) AS card_rows, coalesce(ip.n, 0) AS instalment_rows,
  coalesce(dl.n, 0) AS distinct_loans
FROM ids i LEFT JOIN apps a ON i.SK_ID_CURR = a.SK_ID_CURR
LEFT JOIN b ON i.SK_ID_CURR = b.SK_ID_CURR LEFT JOIN bb ON i.SK_ID_CURR = bb.SK_ID_CURR
LEFT JOIN p ON i.SK_ID_CURR = p.SK_ID_CURR LEFT JOIN pc ON i.SK_ID_CURR = pc.SK_ID_CURR
LEFT JOIN cc ON i.SK_ID_CURR = cc.SK_ID_CURR LEFT JOIN ip ON i.SK_ID_CURR = ip.SK_ID_CURR
LEFT JOIN dl ON i.SK_ID_CURR = dl.SK_ID_CURR
WHERE i.SK_ID_CURR IS NOT NULL
"""

WIDE_JOIN_SIZE_SQL = """
WITH bbc AS (SELECT SK_ID_BUREAU AS k, count(*) AS n FROM bureau_balance GROUP BY 1),
bsum AS (SELECT b.SK_ID_CURR, sum(greatest(coalesce(c.n, 0), 1)) AS B FROM bureau b
         LEFT JOIN bbc c ON b.SK_ID_BUREAU IS NOT DISTINCT FROM c.k GROUP BY 1),
pos AS (SELECT SK_ID_PREV AS k, count(*) AS n FROM pos_cash_balance GROUP BY 1),
inst AS (SELECT SK_ID_PREV AS k, count(*) AS n FROM installments_payments GROUP BY 1),
card AS (SELECT SK_ID_PREV AS k, count(*) AS n FROM credit_card_balance GROUP BY 1),
psum AS (SELECT p.SK_ID_CURR, sum(greatest(coalesce(a.n, 0), 1) * greatest(coalesce(i.n, 0), 1)
                                  * greatest(coalesce(c.n, 0), 1)) AS P
         FROM previous_application p
         LEFT JOIN pos a ON p.SK_ID_PREV IS NOT DISTINCT FROM a.k
         LEFT JOIN inst i ON p.SK_ID_PREV IS NOT DISTINCT FROM i.k
         LEFT JOIN card c ON p.SK_ID_PREV IS NOT DISTINCT FROM c.k GROUP BY 1),
nulls AS (SELECT
  greatest((SELECT count(*) FROM bureau_balance WHERE SK_ID_BUREAU IS NULL), 1) AS B0,
  greatest((SELECT count(*) FROM pos_cash_balance WHERE SK_ID_PREV IS NULL), 1)
  * greatest((SELECT count(*) FROM installments_payments WHERE SK_ID_PREV IS NULL), 1)
  * greatest((SELECT count(*) FROM credit_card_balance WHERE SK_ID_PREV IS NULL), 1) AS P0)
SELECT a.SK_ID_CURR, (coalesce(bsum.B, nulls.B0) * coalesce(psum.P, nulls.P0))::bigint AS rows
FROM application_train a CROSS JOIN nulls
LEFT JOIN bsum ON a.SK_ID_CURR = bsum.SK_ID_CURR LEFT JOIN psum ON a.SK_ID_CURR = psum.SK_ID_CURR
"""

BUREAU_BRANCH_JOIN_SQL = ("SELECT a.*, " + ", ".join(
    ("b.AMT_ANNUITY AS AMT_ANNUITY_bureau" if c == "AMT_ANNUITY" else f"b.{c}")
    for c, _ in columns_of("bureau") if c != "SK_ID_CURR")
    + ", bb.MONTHS_BALANCE, bb.STATUS FROM application_train a"
    " LEFT JOIN bureau b ON a.SK_ID_CURR IS NOT DISTINCT FROM b.SK_ID_CURR"
    " LEFT JOIN bureau_balance bb ON b.SK_ID_BUREAU IS NOT DISTINCT FROM bb.SK_ID_BUREAU")


SELECT_COLUMNS_SQL = "SELECT SK_ID_BUREAU, MONTHS_BALANCE FROM bureau_balance"

LEFT_JOIN_SQL = ("SELECT a.*, " + ", ".join(
    ("b.AMT_ANNUITY AS AMT_ANNUITY_bureau" if c == "AMT_ANNUITY" else f"b.{c}")
    for c, _ in columns_of("bureau") if c != "SK_ID_CURR")
    + " FROM application_train a"
    " LEFT JOIN bureau b ON a.SK_ID_CURR IS NOT DISTINCT FROM b.SK_ID_CURR")

# Contract status values of the POS/cash months.
POS_CASH_STATUS_VALUES = ["Active", "Approved", "Called in", "Cancelled", "Completed",
                          "Goods returned", "Signed", "Written down", "XNA"]

CATEGORY_SHARES_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"avg((NAME_CONTRACT_STATUS IS NOT DISTINCT FROM {_s(v)})::int)::double"
    f" AS {_q('pos_cash_name_contract_status__' + v)}" for v in POS_CASH_STATUS_VALUES
) + " FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR"

_APPLICANT_TABLES = ("bureau", "previous_application", "pos_cash_balance", "credit_card_balance")

APPLICANT_CATEGORY_PROFILE_SQL = _union([
    f"SELECT SK_ID_CURR, {_s(t)} AS table_name, {_s(c)} AS column_name, {_q(c)} AS value,"
    f" count(*) / any_value(n) AS share FROM (SELECT *, count(*) OVER (PARTITION BY SK_ID_CURR) AS n FROM {t})"
    f" WHERE SK_ID_CURR IS NOT NULL AND {_q(c)} IS NOT NULL GROUP BY SK_ID_CURR, {_q(c)}"
    for t in _APPLICANT_TABLES for c, ty in columns_of(t) if ty == "string"] + [
    "SELECT SK_ID_CURR, 'bureau_balance', 'STATUS', v.STATUS, sum(coalesce(s.n, 0) / c.n) / count(*) AS share"
    " FROM (SELECT DISTINCT SK_ID_CURR, SK_ID_BUREAU FROM bureau WHERE SK_ID_CURR IS NOT NULL) b"
    " JOIN (SELECT SK_ID_BUREAU, count(*) AS n FROM bureau_balance GROUP BY 1) c USING (SK_ID_BUREAU)"
    " CROSS JOIN (SELECT DISTINCT STATUS FROM bureau_balance WHERE STATUS IS NOT NULL) v"
    " LEFT JOIN (SELECT SK_ID_BUREAU, STATUS, count(*) AS n FROM bureau_balance GROUP BY 1, 2) s"
    " ON s.SK_ID_BUREAU = b.SK_ID_BUREAU AND s.STATUS = v.STATUS"
    " GROUP BY SK_ID_CURR, v.STATUS HAVING sum(coalesce(s.n, 0)) > 0"])

CATEGORY_DEFAULT_RATES_SQL = _union([
    f"SELECT {_s(t)} AS table_name, {_s(c)} AS column_name, h.{_q(c)} AS value,"
    " count(DISTINCT a.SK_ID_CURR) AS applicants,"
    " count(DISTINCT a.SK_ID_CURR) FILTER (WHERE a.TARGET = 1) AS defaults,"
    " count(DISTINCT a.SK_ID_CURR) FILTER (WHERE a.TARGET = 1) / count(DISTINCT a.SK_ID_CURR) AS default_rate"
    f" FROM {source} h JOIN application_train a ON a.SK_ID_CURR = h.SK_ID_CURR"
    f" WHERE h.{_q(c)} IS NOT NULL GROUP BY h.{_q(c)}"
    for t, source in [*((t, t) for t in ("application_train", *_APPLICANT_TABLES)),
                      ("bureau_balance", "(SELECT SK_ID_CURR, STATUS FROM bureau_balance JOIN bureau USING (SK_ID_BUREAU))")]
    for c, ty in columns_of(t) if ty == "string"])

BUREAU_BALANCE_LATEST_SQL = (
    "SELECT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM (SELECT *, row_number() OVER () AS n FROM bureau_balance)"
    " QUALIFY MONTHS_BALANCE IS NULL OR row_number() OVER (PARTITION BY SK_ID_BUREAU, MONTHS_BALANCE ORDER BY n DESC) = 1")

INSTALMENT_SETTLEMENT_SQL = (
    "WITH p AS (SELECT DISTINCT * FROM installments_payments),"
    " i AS (SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT,"
    " coalesce(sum(AMT_PAYMENT), 0) AS paid FROM p GROUP BY ALL),"
    " d AS (SELECT DISTINCT * EXCLUDE (AMT_PAYMENT) FROM p WHERE AMT_PAYMENT IS NOT NULL AND DAYS_ENTRY_PAYMENT IS NOT NULL),"
    " s AS (SELECT d.*, sum(p.AMT_PAYMENT) AS until FROM d JOIN p ON d.SK_ID_CURR = p.SK_ID_CURR"
    " AND d.SK_ID_PREV IS NOT DISTINCT FROM p.SK_ID_PREV AND d.NUM_INSTALMENT_VERSION = p.NUM_INSTALMENT_VERSION"
    " AND d.NUM_INSTALMENT_NUMBER = p.NUM_INSTALMENT_NUMBER AND d.DAYS_INSTALMENT = p.DAYS_INSTALMENT"
    " AND d.AMT_INSTALMENT = p.AMT_INSTALMENT AND p.DAYS_ENTRY_PAYMENT <= d.DAYS_ENTRY_PAYMENT GROUP BY ALL)"
    " SELECT i.*, (SELECT min(s.DAYS_ENTRY_PAYMENT) FROM s WHERE s.SK_ID_CURR = i.SK_ID_CURR"
    " AND s.SK_ID_PREV IS NOT DISTINCT FROM i.SK_ID_PREV AND s.NUM_INSTALMENT_VERSION = i.NUM_INSTALMENT_VERSION"
    " AND s.NUM_INSTALMENT_NUMBER = i.NUM_INSTALMENT_NUMBER AND s.DAYS_INSTALMENT = i.DAYS_INSTALMENT"
    " AND s.AMT_INSTALMENT = i.AMT_INSTALMENT AND s.until >= i.AMT_INSTALMENT - 0.005) - i.DAYS_INSTALMENT AS days_late FROM i")


def _trends(table: str, prefix: str) -> str:
    names = [c for c, ty in columns_of(table) if ty != "string" and c not in ("SK_ID_CURR", "SK_ID_PREV", "MONTHS_BALANCE")]
    slopes = ", ".join(f"CASE WHEN count(DISTINCT MONTHS_BALANCE) FILTER (WHERE {c} IS NOT NULL) > 1"
                       f" THEN regr_slope({c}, MONTHS_BALANCE) END AS {c}" for c in names)
    return (f"(SELECT SK_ID_CURR, {', '.join(f'avg({c}) AS {prefix}{c}' for c in names)}"
            f" FROM (SELECT SK_ID_CURR, SK_ID_PREV, {slopes} FROM {table} GROUP BY 1, 2) GROUP BY 1)")


HISTORY_TRENDS_SQL = (f"SELECT * FROM {_trends('pos_cash_balance', 'trend_pos_cash_')}"
                      f" FULL JOIN {_trends('credit_card_balance', 'trend_cc_bal_')} USING (SK_ID_CURR)")

STATUS_MIGRATION_SQL = (
    f"WITH m AS ({BUREAU_BALANCE_LATEST_SQL}) SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS transitions,"
    " count(*) / sum(count(*)) OVER (PARTITION BY a.STATUS) AS share FROM m a JOIN m b"
    " ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1"
    " WHERE a.STATUS IS NOT NULL AND b.STATUS IS NOT NULL GROUP BY 1, 2")

# Compares all pairs, so it is for small tables only.
NEIGHBOUR_DEFAULT_RATES_SQL = (
    "WITH t AS (SELECT SK_ID_CURR, TARGET, EXT_SCORE_1 AS x, EXT_SCORE_2 AS y, EXT_SCORE_3 AS z FROM application_train),"
    " a AS (SELECT SK_ID_CURR, x, y, z, true AS known FROM t UNION ALL"
    " SELECT SK_ID_CURR, EXT_SCORE_1, EXT_SCORE_2, EXT_SCORE_3, false FROM application_test),"
    " p AS (SELECT a.SK_ID_CURR, known, TARGET, sqrt(coalesce((a.x - t.x) ** 2, 0) + coalesce((a.y - t.y) ** 2, 0)"
    " + coalesce((a.z - t.z) ** 2, 0)) AS d FROM a JOIN t ON (a.x IS NULL) = (t.x IS NULL) AND (a.y IS NULL) = (t.y IS NULL)"
    " AND (a.z IS NULL) = (t.z IS NULL) AND NOT (known AND a.SK_ID_CURR = t.SK_ID_CURR)),"
    " r AS (SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR, known ORDER BY d) AS i FROM p),"
    " f AS (SELECT *, max(d) FILTER (WHERE i <= 100) OVER (PARTITION BY SK_ID_CURR, known) AS far FROM r),"
    " n AS (SELECT SK_ID_CURR, known, count(*) AS neighbours, avg(TARGET) AS default_rate FROM f WHERE d <= far + 1e-9 GROUP BY 1, 2)"
    " SELECT SK_ID_CURR, coalesce(neighbours, 0) AS neighbours, default_rate FROM a LEFT JOIN n USING (SK_ID_CURR, known)")

APPEND_COLUMNS_SQL = (
    "SELECT *, DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS DAYS_LATE, AMT_INSTALMENT - AMT_PAYMENT AS AMT_UNPAID"
    " FROM installments_payments")

JOIN_SUFFIXES_SQL = (
    "SELECT c.*, " + ", ".join(
        f"p.{_q(c)} AS {_q(c + '_application' if c in dict(columns_of('credit_card_balance')) else c)}"
        for c, _ in columns_of("previous_application") if c != "SK_ID_PREV")
    + " FROM credit_card_balance c LEFT JOIN previous_application p ON c.SK_ID_PREV = p.SK_ID_PREV")
