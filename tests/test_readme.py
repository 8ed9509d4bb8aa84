"""Check that the README examples run as written against synthetic rows and files."""

import gzip
import re
from pathlib import Path

from tests.helpers import make_store


def test_readme_python_examples(spark, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    events_df = spark.range(3).selectExpr(
        "'ann' AS customer", "id AS event_id", "string(id) AS text"
    )
    events_df.write.parquet(f"{tmp_path}/inbox")
    make_store(tmp_path / "exports", {"/a/people.csv": b"1,Zo\xeb\r\nnonsense"})
    stream_df = spark.readStream.schema(events_df.schema).parquet(f"{tmp_path}/inbox")
    namespace = {"spark": spark, "events": events_df, "event_stream": stream_df}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example.replace("/mnt", str(tmp_path)), namespace)
    for folder in ("events", "live"):
        assert (
            gzip.decompress(
                (tmp_path / f"out/{folder}/files/ann/events-0.txt.gz").read_bytes()
            )
            == b"0\n1\n2\n"
        )
    assert sorted(namespace["records"].select("line_no", "id", "name").collect()) == [
        (1, 1, "Zoë"),
        (2, None, None),
    ]
