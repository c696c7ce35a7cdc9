"""Tables over landed CSV folders: what each crawl adds, skips and remembers."""

import uuid

import pytest

from lakeward.plans import folder_tables


@pytest.fixture
def lake(spark, tmp_path):
    """A database, a table name, a landing folder and a function that lands a file there."""
    spark.sql("CREATE DATABASE IF NOT EXISTS folder_tests")
    name = f"t_{uuid.uuid4().hex[:8]}"
    root = tmp_path / "land ing"

    def land(path, text):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(text)

    def crawl():
        done = folder_tables.crawl_folders(spark, str(root), "folder_tests", name, str(tmp_path / "state"))
        return {r.folder.rsplit("/", 1)[1]: (r.action, r.reason) for r in done.collect()}

    def rows(columns="*"):
        return sorted(tuple(r) for r in spark.table(f"folder_tests.{name}").selectExpr(columns).collect())

    return land, crawl, rows, f"folder_tests.{name}", str(tmp_path / "state")


def test_second_crawl_shows_only_new_folders(spark, lake):
    land, crawl, rows, table, state = lake
    land("day=1/a.csv", 'id,note\n1,"x\ny"\n')
    land("day=1/b.csv", "id,note\n2,\n")
    assert crawl() == {"day=1": ("ADDED", None)}
    assert rows() == [(1, "x\ny", "1"), (2, None, "1")]
    land("day=a b/a.csv", "id,note\n3,z\n")
    assert len(rows()) == 2
    assert crawl() == {"day=a%20b": ("ADDED", None)}
    assert rows() == [(1, "x\ny", "1"), (2, None, "1"), (3, "z", "a b")]
    land("day=1/late.csv", "id,note\n4,late\n")
    assert crawl() == {}
    assert [r[0] for r in rows()] == [1, 2, 3, 4]


def test_folders_that_do_not_fit_are_skipped_until_they_do(lake):
    land, crawl, rows, table, state = lake
    land("day=1/a.csv", "id,paid,since\n1,true,2024-02-29\n")
    crawl()
    land("day=2/a.csv", "id,paid,since,more\n2,true,2024-01-01,x\n")
    land("day=3/a.csv", "paid,id,since\ntrue,3,2024-01-01\n")
    land("day=4/a.csv", "id,paid,since\nfour,true,2024-01-01\n")
    land("day=5/sub/a.csv", "id,paid,since\n5,true,2024-01-01\n")
    land("day=6/a.csv", "id,paid\n6,false\n")
    land("day=7/a.csv", "id,paid,since\n")
    got = crawl()
    assert {f: a for f, (a, _) in got.items()} == {"day=2": "SKIPPED", "day=3": "SKIPPED", "day=4": "SKIPPED", "sub": "SKIPPED", "day=6": "ADDED", "day=7": "ADDED"}
    assert "more" in got["day=2"][1] and "id" in got["day=4"][1]
    assert [r[0] for r in rows()] == [1, 6]
    land("day=4/a.csv", "id,paid,since\n4,true,2024-01-01\n")
    assert crawl()["day=4"] == ("ADDED", None)
    assert [r[0] for r in rows()] == [1, 4, 6]


def test_stop_before_recording_and_lost_catalog_lose_nothing(spark, lake, monkeypatch):
    land, crawl, rows, table, state = lake
    land("p/1/a.csv", "id\n1\n")
    crawl()
    land("p/2/a.csv", "id\n2\n")
    with monkeypatch.context() as m:
        m.setattr(folder_tables, "add_partitions", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            crawl()
    assert crawl() == {"2": ("ADDED", None)}
    spark.sql(f"DROP TABLE {table}")
    assert crawl() == {}
    assert rows("concat_ws('/', id, partition_0, partition_1)") == [("1/p/1",), ("2/p/2",)]


def test_merged_types_equal_one_crawl_of_everything(spark, lake, tmp_path):
    land, crawl, rows, table, state = lake
    land("d=1/a.csv", "a,b,c,d\n1,1,,x\n")
    crawl()
    land("d=2/a.csv", "a,b,c,d\n2,,2024-01-01,\n")
    land("d=3/a.csv", "a,b,c,d\n3,4,2024-01-02,1\n")
    crawl()
    merged = {r.name: r.found for r in folder_tables.column_types(spark, state).collect()}
    folder_tables.crawl_folders(spark, str(tmp_path / "land ing"), "folder_tests", f"{table.split('.')[1]}_all", str(tmp_path / "all"))
    whole = {r.name: (r.registered, r.found) for r in folder_tables.column_types(spark, str(tmp_path / "all")).collect()}
    assert merged == {"a": "bigint", "b": "bigint", "c": "date", "d": "string"}
    assert whole == {c: (t, t) for c, t in merged.items()}
