from faultscope.cli import build_parser, main
from faultscope.llm.__main__ import COMMANDS
from tests.support import collect_sorted_column


def test_cli_writes_shards(spark, data_root, tmp_path):
    arguments = f"shuffled_shards {data_root}/sf0.001 --output-dir {tmp_path} --shards 4 --show 0"
    assert main(arguments.split(), build_parser(COMMANDS)) == 0
    assert (
        collect_sorted_column(
            spark.read.parquet(f"{tmp_path}/shards").groupBy("shard").count(), "count"
        )
        == [50] * 4
    )
