"""Tests for column expressions against hand-written input/output pairs. The malformed inputs are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from courtlens.functions import json_text, labels, money, text, times
from courtlens.sources import table_schema
from tests.support import make_df, settings

HOURS = {
    "2020-03-01 00:00:00": "0-08点",
    "2020-03-01 07:59:59": "0-08点",
    "2020-03-01 10:00": "10-12点",
    "2020-03-01 13": "12-14点",
    "2020-02-30 17:59": "14-18点",
    "x +18 y": "18-22点",
    "2020-03-01 22:00": "22-24点",
    "2020-03-01 24:00": "其他",
    "2020-03-01 -1:00": "其他",
    "2020-03-01 99999999999:00": "其他",
    "2020-03-01": "其他",
    "2020-03-01  10:00": "其他",
    " 2020-03-01 10:00": "其他",
    "2020-03-01T10:00:00": "其他",
    "": "其他",
    None: "其他",
}

CASES = {
    labels.stay_band: {
        "2天3小时": "24小时以上",
        "半天": "24小时以上",
        "1小时5分": "1-2小时",
        "+1小时": "1-2小时",
        "2小时": "2-4小时",
        "3小时59分": "2-4小时",
        "4小时": "4-12小时",
        "11小时": "4-12小时",
        "12小时": "12-24小时",
        "23小时": "12-24小时",
        **dict.fromkeys(
            ["24小时", "0小时10分", "1.5小时", "小时", " 1小时", "-1小时", None], "其他"
        ),
        **dict.fromkeys(["35分钟", "abc", ""], "1小时内"),
    },
    labels.entry_hour_band: {
        **HOURS,
        "2020-03-01 08:00:00": "08-10点",
        "2020-03-01 9:59": "08-10点",
    },
    labels.pass_hour_band: {
        **HOURS,
        "2020-03-01 08:00:00": "8-10点",
        "2020-03-01 9:59": "8-10点",
    },
    labels.written_day: {
        "2020-03-01 10:00:00": "2020-03-01",
        "2020-03-01T10:00": "2020-03-01T10:00",
        "": "",
        " x": "",
        "  ": "其他",
        None: "其他",
    },
    labels.energy_class: {
        "粤B12345": "非新能源",
        "粤BD12345": "新能源",
        "": "非新能源",
        None: "其他",
    },
    labels.drive_class: {
        "粤BD12345": "纯电动",
        "粤BF12345": "混合动力",
        "粤BA12345": "其他",
        "粤Bd12345": "其他",
        "粤BD1234": "非新能源",
        None: "其他",
    },
    labels.user_type: {
        **dict(
            zip(
                "1234567",
                ["业主", "家属", "租客", "访客", "物业", "快递", "外卖"],
                strict=True,
            )
        ),
        **dict.fromkeys(["1.9", "01", "+1"], "业主"),
        **dict.fromkeys(["0", "9", "-1", "2147483647"], "其他"),
        **dict.fromkeys(["x", "", " 1", "1\n", "2147483648", None]),
    },
    labels.credential: {
        "2": "卡片",
        "3": "卡片",
        "5": "车牌",
        "6": "指纹",
        "7": "人脸",
        "8": "二维码",
        "9": "蓝牙",
        "10": "密码",
        "12": "NFC",
        **dict.fromkeys(["1", "4", "11"], "其他"),
        None: None,
    },
    labels.fee_type: {
        **dict(
            zip(
                "1234567",
                "月保停车 固定车位 物业缴费 临时停车 预缴 临时停车 其他".split(),
                strict=True,
            )
        ),
        None: None,
    },
    labels.unit_type: {
        "1": "集团",
        "2": "分公司",
        "3": "项目",
        **dict.fromkeys(["9", "03", "1 ", None], "其他"),
    },
    labels.standard_province: {
        "广东": "广东省",
        " 广东": " 广东省",
        "广东省": "广东省",
        "深圳": "广东省",
        "深圳市": "深圳市",
        "北京": "北京市",
        "上海浦东": "上海市",
        "重庆天津": "天津市",
        "重庆": "重庆市",
        "内蒙古": "内蒙古自治区",
        "新疆": "新疆维吾尔自治区",
        "广西省": "广西壮族自治区",
        "宁夏": "宁夏回族自治区",
        "西藏": "西藏自治区",
        "香港": "香港省",
        **dict.fromkeys(["", "  ", "\t", None], "其他"),
    },
    labels.device_kind: {
        "12栋2单元门禁 ": "栋单元门禁",
        "会所门禁": "会所门禁",
        None: None,
    },
    text.filled: {"a": True, " ": True, "": False, None: None},
    text.is_empty: {"a": False, " ": False, "": True, None: True},
    text.loose_id: {" Ab-É ": "ab-É", "\tA": "\ta", None: None},
    money.amount: {
        " -12.50 ": Decimal("-12.5"),
        "+3": Decimal(3),
        ".005": Decimal("0.005"),
        **dict.fromkeys(
            ["", "1e3", "NaN", "1,280.00", "￥3", "１２", "3\n", "1 2", "9" * 40, None]
        ),
    },
    money.lenient_amount: {
        "1e3": Decimal(1000),
        "\t3.5\n": Decimal("3.5"),
        **dict.fromkeys(["NaN", "Infinity", "3元"]),
    },
    times.exact_date: {
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(["2020-02-30", "2020-2-3", "2020-02-03 ", "0000-01-01", None]),
    },
    times.to_moment: {
        "1970-01-01 00:00:01": 1,
        "1969-12-31 23:59:59": -1,
        "2020-03-08 02:30:00": times.date_to_epoch_seconds(date(2020, 3, 8)) + 9000,
        **dict.fromkeys(
            [
                "2020-02-30 01:00:00",
                "2020-03-01 24:00:00",
                "2020-03-01 23:59:60",
                "2020-03-01 8:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2020-03-01T08:00:00",
                "2020-03-01 08:00:00.0",
                "2020-03-01 08:00:00\n",
                "2020-03-01",
                None,
            ]
        ),
    },
    json_text.integer_list: {
        " [2, 7 ,-1]\n": ["2", "7", "-1"],
        f"[{'9' * 30}]": ["9" * 30],
        "[]": [],
        **dict.fromkeys(
            [
                "[2,",
                "[2,]",
                "2",
                '["2"]',
                "[2.0]",
                "[02]",
                "[null]",
                "[2]x",
                "[[2]]",
                "",
                None,
            ]
        ),
    },
    json_text.string_list: {
        r' ["a", "\u95e8\"", ""] ': ["a", '门"', ""],
        json.dumps(["门\n" * 3000] * 50 + ["a"] * 20_000): ["门\n" * 3000] * 50
        + ["a"] * 20_000,
        "[]": [],
        **dict.fromkeys(
            [
                '["a"',
                '["a",1]',
                "[null]",
                "['a']",
                '["a"]]',
                r'["\q"]',
                '["a\nb"]',
                "a",
                None,
            ]
        ),
    },
}


def evaluate(spark, function, inputs) -> dict:
    return dict(
        make_df(spark, "text string", [(value,) for value in inputs])
        .select("text", function("text"))
        .collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, function, CASES[function]) == CASES[function]


def test_epoch_seconds_round_trip(spark):
    inputs = [
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "2020-03-08 02:30:00",
        "9999-12-31 23:59:59",
    ]
    formatted = evaluate(
        spark,
        lambda column: times.format_epoch_seconds(times.to_moment(column)),
        inputs,
    )
    assert formatted == {value: value for value in inputs}


def test_round_to_cents_rounds_half_up_and_returns_null_on_overflow(spark):
    expected = {
        "0.125": Decimal("0.13"),
        "-0.125": Decimal("-0.13"),
        "0.1249": Decimal("0.12"),
        "99999999.995": None,
    }
    assert (
        evaluate(
            spark,
            lambda column: money.round_to_cents(money.amount(column), digits=10),
            expected,
        )
        == expected
    )


def test_multiplication_preserves_decimal_scale(spark):
    inputs = ["1.0049996", "-0.000000000001", "123456789012.123456789012", "-7"]
    expected = {None: None, **{value: Decimal(value) * -3 for value in inputs}}
    assert (
        evaluate(
            spark,
            lambda column: money.multiplied(money.amount(column), expr("-3L")),
            expected,
        )
        == expected
    )


def test_parse_json_object_requires_single_valid_object(spark):
    valid_cases = {
        '{"a":"x"}': ("x",),
        ' {"b":{"a":1},"a":"\\u95e8"}\n': ("门",),
        '{"a":7}': ("7",),
        "{}": (None,),
    }
    invalid_inputs = [
        '{"a":"x"',
        '{"a":"x"} x',
        '{"a":"x"}{}',
        '{"a":"x"},{}',
        '{"a":"x"}]',
        '[{"a":"x"}]',
        "{'a':'x'}",
    ]
    invalid_inputs += [
        '{"a":"x"},null] junk',
        '{"a":"x"},{"_seal":""}] junk',
        '{"a":"x"},{"_seal":',
    ]
    expected = valid_cases | dict.fromkeys(
        [*invalid_inputs, '{"a":NaN}', "null", "1", "", " ", None]
    )
    assert (
        evaluate(
            spark,
            lambda column: json_text.parse_json_object(column, table_schema("a")),
            expected,
        )
        == expected
    )


def test_join_matching_names_sorts_alphabetically(spark):
    null_condition = lit(None).cast("boolean")
    conditions = {
        "zeta": lit(True),
        "mid": lit(False),
        "unknown": null_condition,
        "alpha": lit(True),
    }
    assert (
        spark.range(1).select(text.join_matching_names(conditions)).first()[0]
        == "alpha,zeta"
    )
