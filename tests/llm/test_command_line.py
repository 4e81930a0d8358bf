import pandas as pd

from tamiz.llm.__main__ import main
from tamiz.llm.corpus import DOCUMENTS
from tests.support import write_table


def test_writes_output_to_directory_named_after_job(spark, tmp_path):
    write_table(
        tmp_path, DOCUMENTS, [{"doc_id": 1, "text": "Released under the MIT License."}]
    )
    main(
        [
            "license_findings",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert list(pd.read_parquet(tmp_path / "out/license_findings").category) == [
        "permissive"
    ]
