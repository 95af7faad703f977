import pytest
from pyspark.sql import functions as F

from faultscope.llm.files import create_file
from faultscope.llm.samples import sample_by_hash
from faultscope.llm.warc import list_archives
from tests.support import collect_sorted_column


def test_failed_write_leaves_no_file_and_retry_succeeds(spark, tmp_path):
    path = tmp_path / "one.warc.gz"
    with pytest.raises(RuntimeError), create_file(f"file:{path}") as stream:
        stream.write(b"half")
        raise RuntimeError("planned loss")
    assert list_archives(spark, str(tmp_path)).isEmpty()
    with create_file(f"file:{path}") as stream:
        stream.write(b"whole")
    assert (
        collect_sorted_column(list_archives(spark, str(tmp_path)), "file")
        == [path.name]
        and path.read_bytes() == b"whole"
    )


@pytest.mark.parametrize("n_rows", [0, 30, 20_000])
def test_sample_returns_rows_with_lowest_hashes(spark, n_rows):
    expected_df = (
        spark.range(n_rows).orderBy(F.shiftrightunsigned(F.xxhash64("id"), 1)).limit(50)
    )
    assert collect_sorted_column(
        sample_by_hash(spark.range(n_rows, numPartitions=5), 50), "id"
    ) == collect_sorted_column(expected_df, "id")
