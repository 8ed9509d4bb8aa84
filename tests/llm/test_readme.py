"""Check that the example in the subpackage's README runs unmodified."""

import re
from pathlib import Path

from spoolway.llm import plans


def test_readme_python_example_runs(spark, test_data_dir, model_path):
    tables = {
        "docs": "documents",
        "labels": "labels",
        "turns": "conversations",
        "embeddings": "embeddings",
    }
    namespace = {
        name: plans.read_table(spark, f"{test_data_dir}/sf0.001", table)
        for name, table in tables.items()
    }
    readme = Path(plans.__file__).with_name("README.md").read_text(encoding="utf-8")
    namespace |= {"spark": spark, "model_path": model_path}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert all(
        namespace[result].count()
        for result in ("sequences", "transcripts", "neighbours")
    )
