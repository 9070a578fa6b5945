"""Property tests: cleaning, counts and the summary against a plain Python
model of the same rules, on generated rows with tokens, repeats and odd dates."""

import math
import re
from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sales_rows import raw_rows
from ledgerline.functions import NULL_TOKENS
from ledgerline.operators import cleaning, conform, reports

FECHAS = ["2025-01-10", "2025-01-31T22:45:00-03:00", "2024-02-29", "2024-02-30", "10/02/2025", "NA", "", None,
          "2025-12-31 23:59", "2025-01-10 00:00:00"]
REGIONS = ["Norte", "norte", "Norte ", "Sur", "Bahía", "Bahía", "N/A", None, "na"]
PRODUCTS = ["P1", "P 1", "Café", "Café", "x" * 300, "null", None]
QUANTITIES = ["1", "1.0", "2", "-3", "0", "12", "None", None]
PRICES = ["10.5", "10.50", "0.1", "12", "-2.25", "nan", None]

ROW = st.tuples(st.sampled_from(FECHAS), st.sampled_from(REGIONS), st.sampled_from(PRODUCTS),
                st.sampled_from(QUANTITIES), st.sampled_from(PRICES))

_DATE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$")


def _null(v):
    return None if v is None or v in NULL_TOKENS else v


def _model_date(text):
    m = _DATE.match(text)
    if not m:
        return None
    try:
        d = datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4] or 0), int(m[5] or 0))
    except ValueError:
        return None
    zone = m[7]
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        d -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return date(d.year, d.month, d.day)


def _model(rows):
    conformed = []
    for f, r, p, q, pr in rows:
        q, pr = _null(q), _null(pr)
        conformed.append((_null(f), _null(r), _null(p), None if q is None else int(float(q)), None if pr is None else float(pr)))
    groups = {}
    for row in conformed:
        groups[row] = groups.get(row, 0) + 1
    clean = sorted(g for g in groups if None not in g)
    summary = {}
    for f, r, p, q, pr in clean:
        d = _model_date(f)
        key = (r, d.year if d else None, d.month if d else None)
        summary[key] = summary.get(key, 0.0) + q * pr
    counts = (len(rows), len(rows) - len(groups), sum(1 for g in groups if None in g), len(clean), len(summary))
    return clean, counts, {k: math.floor(v * 100 + 0.5) / 100 for k, v in summary.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=40))
def test_cleaning_matches_model(spark, rows):
    conformed = conform.conform_schema(raw_rows(spark, rows))
    clean_df = cleaning.clean_table(conformed)
    clean, counts, summary = _model(rows)
    assert sorted(tuple(r) for r in clean_df.collect()) == clean
    got = cleaning.run_counts(conformed).first()
    assert (got["rows_read"], got["duplicates_removed"], got["null_rows_removed"], got["clean_rows"],
            got["summary_rows"]) == counts
    for r in reports.monthly_summary(clean_df).collect():
        assert abs(r["total_ventas"] - summary[(r["region"], r["anio"], r["mes"])]) <= 0.011
    assert len(summary) == got["summary_rows"]


def _csv_line(fields):
    """One CSV line as a standard writer would produce it for ``fields``."""
    import csv
    import io

    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"ñ½×🙂.-')), min_size=0, max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=30))
def test_csv_split_matches_python_csv(spark, lines):
    from pyspark.sql import functions as F

    from ledgerline.sources.landing import split_csv_line

    texts = [_csv_line(f) for f in lines]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["f"] for r in df.select("i", split_csv_line(F.col("t")).alias("f")).collect()}
    for i, fields in enumerate(lines):
        assert got[i] == fields, (texts[i], got[i], fields)
