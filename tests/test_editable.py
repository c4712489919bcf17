import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.plans import written_plans
from tests.rows import configured
from vouchmark.sources.editable import EditableTable


@pytest.mark.parametrize(
    ("split_bytes", "shuffled"), [(2**27, [False]), (4_000, [False, True])]
)
def test_edit_shuffles_only_files_split_across_tasks(
    spark, tmp_path, split_bytes, shuffled
):
    folder = tmp_path / "table"
    folder.mkdir()
    pq.write_table(
        pa.table({"id": range(2_000)}), folder / "large.parquet", row_group_size=500
    )
    pq.write_table(pa.table({"id": [7]}), folder / "small.parquet")
    table = EditableTable(spark, str(folder), str(tmp_path / "drafts"))
    with configured(
        spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
    ), written_plans() as plans:
        table.edit(
            lambda df: df, lambda df: df.withColumn("id", col("id") + 1), shuffles=False
        )
    assert ["Exchange" in plan for plan in plans] == shuffled
    ids_by_file = {
        path.name: sorted(pq.read_table(path)["id"].to_pylist())
        for path in tmp_path.rglob("*.parquet")
    }
    assert ids_by_file == {"large.parquet": list(range(1, 2_001)), "small.parquet": [8]}
