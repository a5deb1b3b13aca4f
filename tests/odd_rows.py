"""Synthetic source rows, sampled from small value pools to produce duplicate keys and tied timestamps.

Malformed timestamps, amounts and JSON payloads are intentional.
"""

import json
import random
from datetime import datetime, timedelta

from courtlens.sources.schemas import ARRIVAL_TABLES

BLANK_VALUES = [None, "", " "]
COURTS = ["c1", "c1", "c1", "c2", "c3", "c4", "😀", "～"]
EDGE_CASE_COURTS = [*BLANK_VALUES, "C1", " c2 ", "unknown", "É"]
PEOPLE = [f"p{i}" for i in range(40)] + ["gatehouse"] * 12
DEVICES = ["东门人行闸", "1栋电梯", "2栋电梯", "会所门禁", "地库B1门禁"]
PLATES = ["粤B12345", "粤B12345", "粤BD12345", "粤BF12345", "粤BA12345", "粤Bd12345"]
PLATES += [f"京A0000{letter}" for letter in "ABCDEFGHJKLM"]
GATE_MODES = ["车牌识别", "刷卡", "扫码", "人工放行", "远程开闸"]
DOOR_OPEN_METHODS = ["刷卡开门", "刷卡开门", "人脸开门", "NFC开门", "远程开门"]
EDGE_CASE_TYPES = [
    *BLANK_VALUES,
    "0",
    "9",
    "-1",
    "1.0",
    "2.7",
    "3.",
    "01",
    "+4",
    " 1",
    "none",
    "40000000000",
    "1\n",
]
AMOUNTS = ["0.00", "3.00", "5", "12.5", "12.50", "40.05", "250.00"]
EDGE_CASE_AMOUNTS = [
    *BLANK_VALUES,
    " 7.25 ",
    "-5.00",
    "+2",
    "0.005",
    "-0.015",
    ".5",
    "99999999.99",
]
EDGE_CASE_AMOUNTS += ["￥3.00", "1,280.00", "NaN", "免费"]
EDGE_CASE_DURATIONS = [
    *BLANK_VALUES,
    "0小时35分",
    "26小时10分",
    "2.5小时",
    "+2小时",
    " 3小时",
]
EDGE_CASE_DURATIONS += ["小时", "半天", "5分1小时", "1234567分"]
EDGE_CASE_TIMES = [
    *BLANK_VALUES,
    "2020-03-01",
    "2020-03-02",
    "2020-02-25",
    "2020-03-16",
    "2020-03-01 10:46",
    "2020-03-01 07:10:27.0",
    "2020/03/01 16:41:59",
    "2020-03-01  21:54:38",
    " 2020-03-01 09:33:03",
    "2020-03-01T19:37:54",
    "2020-03-01 8:35:24",
    "2020-03-01 24:00:00",
    "2020-02-30 10:00:00",
    "2020-03-01 10:00:00\n",
    "2020-03-1",
]
DAYS = [
    datetime(2020, 2, 1) + timedelta(days=offset)
    for offset in (-12, 0, 1, 2, 13, 14, 23, 24, 28, 29, 30, 36, 43)
]
# Seconds since midnight, chosen to fall on or next to the jobs' time boundaries.
SECONDS = [
    0,
    1,
    5,
    6,
    19,
    24,
    600,
    601,
    1800,
    1801,
    3600,
    9000,
    28800,
    43200,
    84600,
    85800,
    86395,
    86399,
]
DURATIONS = [-60, 0, 1, 59, 1800, 3600, 3660, 7200, 40000, 86400, 86401, 400000]


class RandomDataGenerator(random.Random):
    def usually(self, typical_values, edge_cases=BLANK_VALUES, odd_share=0.08):
        return self.choice(edge_cases if self.random() < odd_share else typical_values)

    def time(self) -> datetime:
        return self.choice(DAYS) + timedelta(seconds=self.choice(SECONDS))

    def written(self, timestamp: datetime) -> str | None:
        return self.usually([str(timestamp)], EDGE_CASE_TIMES, 0.12)

    def money(self) -> str | None:
        return self.usually(AMOUNTS, EDGE_CASE_AMOUNTS, 0.25)

    def key(self, cardinality: int) -> str:
        return self.usually(
            [f"k{self.randrange(cardinality)}"], ["hot", "hot", ""], 0.04
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    stays = [_random_stay(rng) for _ in range(600)]
    tables = {
        "device_access": [_random_access_event(rng) for _ in range(2500)],
        "car_parking": stays[:500],
        "ic_card": [_random_card(rng) for _ in range(400)],
        "device_auth": [_random_grant(rng) for _ in range(300)],
        "payment_record": [_random_payment_record(rng) for _ in range(300)],
        "payment_order": [_random_payment_order(rng) for _ in range(300)],
        "base_court": [_random_court(rng) for _ in range(80)],
        "erp_org": [_random_unit(rng) for _ in range(160)],
    }
    tables = {name: rng.with_repeats(rows) for name, rows in tables.items()}
    tables["car_stream"] = _random_messages(rng, stays[200:])
    for source_table, arrival_table in ARRIVAL_TABLES.items():
        tables[arrival_table] = [
            {**row, "arrival_time": rng.time()} for row in tables[source_table]
        ]
    return tables


def _random_access_event(rng: RandomDataGenerator) -> dict:
    return {
        "rowkey": rng.key(3000),
        "courtuuid": rng.usually(COURTS, EDGE_CASE_COURTS),
        "userid": rng.usually(PEOPLE),
        "usertype": rng.usually("1234567", EDGE_CASE_TYPES, 0.2),
        "devicename": rng.usually(DEVICES),
        "updatetime": rng.written(
            rng.usually(
                [rng.time()], [datetime(2000, 1, 1), datetime(1969, 12, 31)], 0.02
            )
        ),
        "description": rng.usually(
            DOOR_OPEN_METHODS, [*BLANK_VALUES, "nfc开门", '失败\n"重试"' * 500]
        ),
    }


def _random_stay(rng: RandomDataGenerator) -> dict:
    entry_time = rng.time()
    seconds = rng.choice(DURATIONS)
    days, minutes = divmod(max(seconds // 60 + rng.choice([0, 0, 1, -2]), 0), 1440)
    duration_text = (
        f"{days}天" * bool(days)
        + f"{minutes // 60}小时" * (minutes >= 60)
        + f"{minutes % 60}分"
    )
    return {
        "rowkey": rng.key(700),
        "carnum": rng.usually(PLATES, [*BLANK_VALUES, "无牌车"]),
        "stoptime": rng.usually(
            [duration_text, f"{duration_text}钟"], EDGE_CASE_DURATIONS, 0.2
        ),
        "intime": rng.written(entry_time),
        "outtime": rng.written(entry_time + timedelta(seconds=seconds)),
        "courtid": rng.usually(COURTS, EDGE_CASE_COURTS),
        "entermodetext": rng.usually(GATE_MODES),
        "exitmodetext": rng.usually(GATE_MODES),
        "carporttypetext": rng.usually(["临时车", "临时车", "月保车"]),
        "consumemoney": rng.money(),
        "payedmoney": rng.money(),
    }


def _random_messages(rng: RandomDataGenerator, stays: list[dict]) -> list[dict]:
    messages = []
    for stay in stays:
        entry_event = {
            name: stay[name] for name in ("rowkey", "carnum", "intime", "courtid")
        }
        correction_event = {
            **stay,
            "payedmoney": rng.money(),
            "lane": {"no": [1, 2], "rowkey": "nested"},
        }
        null_key_event = {**stay, "rowkey": None}
        for payload in rng.choices(
            [entry_event, stay, correction_event, null_key_event], [5, 5, 2, 1], k=3
        ):
            text = json.dumps(payload, ensure_ascii=rng.random() < 0.3)
            malformed = [
                None,
                "",
                " ",
                "ping",
                "null",
                "{}",
                f"[{text}]",
                text[:-1],
                text[:25],
                f"{text} x",
                text * 2,
            ]
            messages.append((stay, rng.usually([text, f" {text}\n"], malformed, 0.12)))
    open_stay = {
        "rowkey": "parked",
        "carnum": "沪C00001",
        "intime": "2020-03-08 02:30:00",
        "courtid": "c1",
    }
    messages.append((open_stay, json.dumps(open_stay)))
    rng.shuffle(messages)
    return [
        {
            "msg_offset": 3_000_000_000 + index // 3,
            "msg_partition": index % 3,
            "msg_time": _random_arrival_time(rng, stay),
            "msg_key": rng.usually([stay["carnum"]]),
            "msg_value": value,
        }
        for index, (stay, value) in enumerate(messages)
    ]


def _random_arrival_time(rng: RandomDataGenerator, stay: dict) -> datetime:
    exit_time = stay.get("outtime")
    sent_at = (
        rng.time()
        if exit_time in EDGE_CASE_TIMES
        else datetime.fromisoformat(exit_time)
    )
    return sent_at + timedelta(seconds=rng.choice([0, 0, 3, 7200, 7200.000001, 90000]))


def _random_card(rng: RandomDataGenerator) -> dict:
    return {
        "rowkey": rng.key(90),
        "cardtype": rng.usually(["IC卡", "ic卡", "CPU卡"]),
        "owneruuid": rng.usually([*PEOPLE[30:], "absent", "absent"]),
        "ownertypetext": rng.usually(["业主", "租客"]),
        "courtid": rng.usually(COURTS, EDGE_CASE_COURTS),
        "cardstatustext": rng.usually(
            ["正常", "正常", "挂失", "冻结", "注销"], [*BLANK_VALUES, "正常 "]
        ),
        "updatetime": rng.written(rng.time()),
    }


def _random_grant(rng: RandomDataGenerator) -> dict:
    def random_json_array(elements, edge_cases):
        text = json.dumps(
            rng.choices(elements, k=rng.randrange(4)), ensure_ascii=rng.random() < 0.3
        )
        return rng.usually(
            [text],
            [
                *BLANK_VALUES,
                *edge_cases,
                f" {text}",
                f"{text} ",
                f"{text}x",
                text[:-1],
                "[null]",
            ],
            0.3,
        )

    return {
        "rowkey": rng.key(200),
        "usertype": rng.usually("1234567", EDGE_CASE_TYPES, 0.2),
        "devicename": random_json_array(
            [*DEVICES, "", 'say "open"'], ["东门人行闸", '["a", 1]', '[["a"]]']
        ),
        "subdevicename": random_json_array(
            ["进门读头", "人脸面板"], ["人脸面板", "[1]"]
        ),
        "credencetype": random_json_array(
            range(-1, 14), ["2", '["2"]', "[2.0]", "[02]", "[[2]]"]
        ),
        "courtuuid": rng.usually(COURTS, EDGE_CASE_COURTS),
        "updatetime": rng.written(rng.time()),
    }


def _random_trade_number(rng: RandomDataGenerator) -> str | None:
    return rng.usually(
        [f"t{rng.randrange(220)}"],
        [*BLANK_VALUES, "T1", "t1 ", "hot", "hot", "hot"],
        0.15,
    )


def _random_timestamp(rng: RandomDataGenerator) -> datetime | None:
    return rng.usually([rng.time(), rng.time() - timedelta(microseconds=1)], [None])


def _random_payment_record(rng: RandomDataGenerator) -> dict:
    return {
        "out_trade_no": _random_trade_number(rng),
        "pay_time": _random_timestamp(rng),
        "total_amount": rng.money(),
    }


def _random_payment_order(rng: RandomDataGenerator) -> dict:
    return {
        "out_trade_no": _random_trade_number(rng),
        "payment_type": rng.usually(range(1, 7), [None, 0, -1, 7, 99], 0.2),
        "court_uuid": rng.usually(COURTS, EDGE_CASE_COURTS),
    }


def _random_version_time(rng: RandomDataGenerator) -> datetime | None:
    return rng.choice(
        [
            None,
            datetime(2020, 2, 25),
            datetime(2020, 3, 1, 8),
            datetime(2020, 3, 2),
            _random_timestamp(rng),
        ]
    )


def _random_court(rng: RandomDataGenerator) -> dict:
    provinces = [
        "广东",
        "广东省",
        "深圳",
        "深圳市",
        " 深圳",
        "上海北京",
        "新疆",
        "西藏自治区",
    ]
    provinces += ["香港", "浦东新区", "\t", "\u3000"]
    return {
        "uuid": rng.choice(
            [*COURTS, "C2", "é", f"idle{rng.randrange(20)}", f"idle{rng.randrange(20)}"]
        ),
        "name": rng.usually(["甲苑", "乙苑"], odd_share=0.3),
        "province": rng.usually(provinces),
        "city": rng.usually(["甲市", "乙市"], odd_share=0.3),
        "district": rng.usually(["东区", "西区"]),
        "update_time": _random_version_time(rng),
    }


def _random_unit(rng: RandomDataGenerator) -> dict:
    unit_id = rng.randrange(80)
    parent_ids = [f"u{max(unit_id - offset, 0)}" for offset in (1, 1, 2, 5)]
    return {
        "uuid": f"u{unit_id}",
        "name": rng.usually(["客服部", "工程部"]),
        "parent_uuid": rng.usually(
            parent_ids, [*BLANK_VALUES, "gone", f"u{unit_id}", f"u{unit_id + 1}"], 0.15
        ),
        "description": rng.usually(["", "第一行\n第二行"]),
        "court_uuid": rng.usually(COURTS, EDGE_CASE_COURTS, 0.4),
        "court_name": rng.usually(["甲苑"]),
        "org_type": rng.usually("123", [*BLANK_VALUES, "03", "1 ", "9"], 0.3),
        "update_time": _random_version_time(rng),
        "delete_flag": rng.usually([1], [0, 2, None], 0.15),
    }
