import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import LongType, StructField, StructType

from reshapekit.schemas.binding import SchemaBindingError, bind_schema
from reshapekit.schemas.descriptor import Descriptor, DescriptorError
from reshapekit.schemas.json_schema import schema_from_sample
from reshapekit.sources.small_tables import create_inline_table
from tests.helpers import assert_rows_equal


def test_descriptor_preserves_array_order_and_metadata():
    entries = [
        {
            "name": "id",
            "_type": "integer",
            "position": 1,
            "nullable": False,
            "primaryKey": True,
        },
        {"name": "active", "_type": "bool", "position": 0, "id": None},
    ]
    descriptor = Descriptor.parse(json.dumps(entries))
    assert descriptor.schema.simpleString() == "struct<id:int,active:boolean>"
    assert [field.nullable for field in descriptor.schema] == [False, True]
    assert descriptor.schema["id"].metadata["position"] == 1
    assert descriptor.primary_key == ["id"]


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (
            '[{"name": "amount", "_type": "money"}]',
            "'amount' has the unknown type 'money'",
        ),
        ('[{"name": "since", "_type": "Date"}]', "'since'"),
        ('[{"name": "a", "_type": "bool"}, {"name": "A", "_type": "bool"}]', "twice"),
        ('[{"_type": "bool"}]', "no column name"),
        ("[]", "at least one column"),
        ("[{", "not JSON"),
    ],
)
def test_invalid_descriptors_are_rejected(text, message):
    with pytest.raises(DescriptorError, match=message):
        Descriptor.parse(text)


def test_schema_from_sample_uses_string_types_and_preserves_field_order():
    schema = schema_from_sample('{"z": 1, "a": {"y": [1], "b": {"c": null}}, "e": {}}')
    expected = "struct<z:string,a:struct<y:string,b:struct<c:string>>,e:string>"
    assert schema.simpleString() == expected
    with pytest.raises(ValueError, match="JSON object"):
        schema_from_sample("[1]")


def test_bind_schema_widens_types_by_name_and_keeps_extra_fields(spark):
    df = create_inline_table(
        spark,
        [
            ("x", 1, [1, None], {"extra": "e", "n": 2}, [{"n": 3}, None], [(4, 5)]),
            (None,) * 6,
        ],
        "other string, n int, list array<int>, nested struct<extra:string, n:int>, "
        "records array<struct<n:int>>, lookup map<int,int>",
    )
    bound_df = bind_schema(
        df,
        "nested struct<n:bigint>, list array<bigint>, n decimal(38,0), "
        "records array<struct<n:string>>, lookup map<bigint,double>",
    )
    assert bound_df.schema.simpleString() == (
        "struct<other:string,n:decimal(38,0),list:array<bigint>,"
        "nested:struct<extra:string,n:bigint>,records:array<struct<n:string>>,"
        "lookup:map<bigint,double>>"
    )
    assert_rows_equal(
        bound_df,
        [("x", Decimal(1), [1, None], ("e", 2), [("3",), None], [5.0]), (None,) * 6],
    )


@pytest.mark.parametrize(
    ("found", "wanted", "field"),
    [
        ("a int", "b int", "b"),
        ("a int", "A int", "A"),
        ("a bigint", "a int", "a"),
        ("a bigint", "a float", "a"),
        ("a bigint", "a double", "a"),
        ("a int", "a float", "a"),
        ("a bigint", "a decimal(18,0)", "a"),
        ("a double", "a decimal(38,18)", "a"),
        ("a decimal(10,2)", "a decimal(10,3)", "a"),
        ("a string", "a int", "a"),
        ("a array<bigint>", "a array<int>", "a"),
        ("a array<int>", "a string", "a"),
        ("a struct<b:int>", "a struct<c:int>", "a.c"),
        ("a array<struct<b:bigint>>", "a array<struct<b:int>>", "a.b"),
    ],
)
def test_bind_schema_reports_missing_or_incompatible_field(spark, found, wanted, field):
    with pytest.raises(SchemaBindingError, match=f"Field '{field}'"):
        bind_schema(create_inline_table(spark, [], found), wanted)


def test_bind_schema_enforces_required_fields(spark):
    schema = StructType([StructField("n", LongType(), nullable=False)])
    assert_rows_equal(
        bind_schema(create_inline_table(spark, [(1,)], "n int"), schema), [(1,)]
    )
    with pytest.raises(PySparkException, match="Required field 'n' is null"):
        bind_schema(
            create_inline_table(spark, [(1,), (None,)], "n int"), schema
        ).collect()
