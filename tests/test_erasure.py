"""Erasure of deleted customers; all names and tax ids here are made up for the test."""

import datetime as dt
import glob

import pyarrow.parquet as pq

from feira.plans import erasure, history
from feira.schemas import CLIENTES
from feira.session import new_run_dir
from feira.sources import sinks

DAYS = [dt.date(2026, 3, d) for d in (2, 3, 4)]


def customer(key, name, day, city="Recife"):
    return (key, name, f"cpf of {name}", f"{name}@x.example", city, "PE", "2024-01-02", "varejo", day, "run")


def values_on_disk(root):
    found = set()
    for path in glob.glob(f"{root}/**/*.parquet", recursive=True):
        for row in pq.ParquetFile(path).read().to_pylist():
            found.update(map(str, row.values()))
    return found


def lake(spark, rows):
    root = new_run_dir(spark, "t_erasure")
    table = spark.createDataFrame(rows, CLIENTES)
    sinks.load_day(table, f"{root}/raw")
    # One version for each day, of which only the last is current.
    versions = history.snapshot_customers_incremental(spark, table, f"{root}/history")
    for _ in range(2):
        sinks.materialize(spark, history.dim_customers(versions), "dim_clientes", f"{root}/dim")
    return root


def erase(spark, root):
    return sorted(map(tuple, erasure.erase_deleted_customers(spark, f"{root}/raw", [f"{root}/history", f"{root}/dim"])
                      .collect()), key=str)


def test_no_file_keeps_an_erased_value(spark):
    rows = [customer(1, "Ana", d) for d in DAYS] + [customer(2, "Bia", d) for d in DAYS[:2]] * 2
    rows += [customer(3, "Caio", DAYS[0]), customer(None, "Davi", DAYS[2]), customer(1, "Ana", DAYS[1], "Olinda")]
    root = lake(spark, rows)
    assert {"Bia", "Caio", "Davi"} <= values_on_disk(root)
    found = erase(spark, root)
    expected = [r if r[0] == 1 else (r[0], None, None, None, None, *r[5:]) for r in rows]
    assert found == sorted(expected, key=str)
    left = values_on_disk(root)
    assert not [v for v in left if any(n in v for n in ("Bia", "Caio", "Davi"))] and "Ana" in left
    files = set(glob.glob(f"{root}/raw/**/*.parquet", recursive=True))
    assert erase(spark, root) == found
    assert set(glob.glob(f"{root}/raw/**/*.parquet", recursive=True)) == files
    kept = {r.cliente_id: r.nome for r in spark.read.parquet(f"{root}/dim/*").collect()}
    assert kept == {1: "Ana", 2: None, 3: None}


def test_a_stopped_erasure_is_finished_by_the_next(spark):
    rows = [customer(1, "Ana", d) for d in DAYS] + [customer(2, "Bia", DAYS[0])]
    root = lake(spark, rows)
    current = erasure.current_customers(spark.createDataFrame(rows, CLIENTES))
    # The new contents of the first day were written, but its old files are already gone.
    first = spark.read.schema(CLIENTES).parquet(f"{root}/raw").where(f"_ingestion_date = '{DAYS[0]}'")
    erasure.Aside(spark, f"{root}/raw").write("days", erasure.erased(first, current))
    spark.createDataFrame([], CLIENTES).drop("_ingestion_date").write.mode("overwrite") \
        .parquet(f"{root}/raw/_ingestion_date={DAYS[0]}")
    found = erase(spark, root)
    assert [r[:2] for r in found if r[8] == DAYS[0]] == [(1, "Ana"), (2, None)] and len(found) == len(rows)
