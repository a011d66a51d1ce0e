from collections import Counter

import pytest

from hearthline.llm.__main__ import main
from tests.llm.support import count_rows_by, write_corpus


def test_cli_writes_job_output_and_rejects_helper_names(spark, tmp_path):
    path_args = [
        "--data",
        write_corpus(spark, tmp_path, [(1, "Under the MIT License.")]),
        "--out",
        f"{tmp_path}/out",
    ]
    main(["license_scan", *path_args])
    assert count_rows_by(
        spark.read.parquet(f"{tmp_path}/out"), "doc_id", "labels"
    ) == Counter([(1, "mit")])
    with pytest.raises(SystemExit):
        main(["read_table", *path_args])
