"""Movements from landing files that a table holds as bytes."""

from __future__ import annotations

import os

import pytest

from starmetrics.plans.labour import loads
from starmetrics.plans.labour.prepare import clean_movements
from starmetrics.sources.tables import read_table
from starmetrics.sources.workspace import shared_dir

RAW = ["period", "region", "state", "city", "sector", "subclass", "salary", "education", "movement_type"]


def test_column_order_line_breaks_and_odd_fields(spark):
    """Two made-up files: quotes and dashes in names, short records, types that are no whole numbers."""
    names = "competência;região;uf;município;seção;subclasse;salário fixo;grau de instrução;movimentação"
    first = f'{names}\r\n202401;Sul;RS;"Vila – d’Água;G;0012;1.412,00;Médio Completo;1\r\n202402;;RS;Vila;G\r\n202402;Sul;RS;V;G;1;;;1.5\r\n'
    turned = ";".join(reversed(names.split(";"))) + ";lote\n2;;n/d;0012;;B\"C;;;202413;7\n\n2;;n/d;0012;;B\"C;;;202413;7"
    files = spark.createDataFrame([("a", first.encode("cp1252")), ("b", turned.encode("cp1252")), ("c", b""), ("d", None)], "file_name string, content binary")
    got = loads.load_movement_files(files, shared_dir(spark, "test_landing")).collect()
    assert [(r.file_name, r.region, r.city, r.subclass, str(r.salary), r.month, r.movement_kind) for r in sorted(got)] == [
        ("a", "Sul", '"Vila – d’Água', "0012", "1412.0000", 1, "hire"),
        ("b", None, 'B"C', "0012", "None", 13, "separation"),
        ("b", None, 'B"C', "0012", "None", 13, "separation"),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_files_equal_plain_parsing(spark, folder):
    data_dir, rows = os.path.join(os.environ["TEST_DATA_DIR"], folder), []
    for name, content in read_table(spark, data_dir, "movement_files").collect():
        header, *records = [line.split(";") for line in bytes(content).decode("cp1252").splitlines()]
        for record in records:
            fields = dict(zip(header, record))
            values = {raw: fields.get(landing) or None for landing, raw in loads.LANDING_HEADERS.items()}
            values["movement_type"] = int(values["movement_type"]) if values["movement_type"] else None
            rows.append((name, *[values[c] for c in RAW]))
    schema = ", ".join(["file_name string", *[f"{c} string" for c in RAW[:-1]], "movement_type long"])
    want = clean_movements(spark.createDataFrame(rows, schema), keep=("file_name",)).collect()
    got = loads.movement_files_load_job(spark, data_dir).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want)) and len(got) > 0
