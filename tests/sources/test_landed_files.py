"""Test CSV ingestion. All file contents, including the malformed lines, are synthetic."""

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.support.results import collect_sorted_tuples
from twofold.sources.csv_files import read_csv
from twofold.sources.tables import read_table


def test_read_csv_with_inferred_schema_matches_pandas(spark, tmp_path):
    path = tmp_path / "weather.csv"
    path.write_text(
        'id,Date,Place,Temp,Wind.Speed,None\n1,2020-01-01,"A, ""B""",1.5,3,NA\n2,2020-01-02,null,n/a,,\n'
    )
    df = read_csv(spark, str(path))
    expected = pd.read_csv(path)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "string",
        "string",
        "double",
        "double",
        "double",
    ]
    assert df.columns == list(expected.columns)
    assert collect_sorted_tuples(df) == [
        tuple(None if pd.isna(value) else value for value in row)
        for row in expected.values
    ]
    explicit_schema = StructType.fromDDL(
        "id int, day date, place string, temp float, wind int, nothing string"
    )
    assert read_csv(spark, str(path), explicit_schema).schema == explicit_schema
    with pytest.raises(ValueError, match="2 columns"):
        read_csv(spark, str(path), explicit_schema[:2])


def test_read_csv_preserves_newlines_in_quoted_fields(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,note\n1,5" of rain\n2\n3,"two\nlines"\n')
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes[0] == ("id", "bigint") and collect_sorted_tuples(df) == [
        (1, '5" of rain'),
        (2, None),
        (3, "two\nlines"),
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_read_csv_rejects_extra_fields_and_invalid_numbers(spark, tmp_path, multi_line):
    (tmp_path / "long.csv").write_text("id,name\n1,x\n2,y,EXTRA\n")
    with pytest.raises(
        PySparkException, match="more fields than the header: 2,y,EXTRA"
    ):
        read_csv(spark, f"{tmp_path}/long.csv", multi_line=multi_line)
    (tmp_path / "units.csv").write_text("temp\n1.5\n-inf\n64F\n")
    with pytest.raises(PySparkException, match="temp is no double: 64F"):
        read_csv(
            spark,
            f"{tmp_path}/units.csv",
            StructType.fromDDL("temp double"),
            multi_line,
        ).collect()
