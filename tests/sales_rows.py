"""Small sales snapshots for the tests."""

SALES_DDL = "fecha string, region string, producto string, cantidad string, precio_unitario string"


def raw_rows(spark, rows, with_pos=True):
    """A feed-like DataFrame of text fields; row_pos follows list order."""
    data = [(i, *r) for i, r in enumerate(rows)] if with_pos else rows
    ddl = ("row_pos bigint, " if with_pos else "") + SALES_DDL
    return spark.createDataFrame(data, ddl)


# Small sales snapshots made up for the tests: a clean one and one with
# repeats, nulls, near-repeats, a bad date and a return.
MINI = [
    ("2024-12-31", "Norte", "P1", "2", "10.50"),
    ("2025-01-01", "Norte", "P1", "3", "10.00"),
    ("2025-01-31", "Norte", "P2", "1", "99.99"),
    ("2025-01-15", "Sur", "P2", "4", "7.50"),
    ("2025-03-01", "Sur", "P1", "10", "1.25"),
    ("2025-01-15", "Este", "P3", "5", "20.00"),
]

DIRTY = [
    ("2025-01-10", "Norte", "P1", "2", "10.50"),
    ("2025-01-10", "Norte", "P1", "2", "10.5"),
    ("2025-01-10", "Norte", "P1", "3", "10.50"),
    ("2025-01-10 00:00:00", "Norte", "P1", "2", "10.50"),
    ("2025-01-10", "norte", "P1", "2", "10.50"),
    ("2025-02-01", "Sur", "", "1", "5.00"),
    ("2025-02-01", "Sur", "", "1", "5.00"),
    ("2025-02-02", "NA", "P2", "1", "5.00"),
    ("10/02/2025", "Sur", "P2", "4", "2.50"),
    ("2025-02-03", "Sur", "P2", "-1", "5.00"),
]
