"""Source system codes and their dashboard labels."""

# Fallback label for unparseable or unmapped values ("other").
OTHER = "其他"

# User types: owner, family, tenant, visitor, staff, courier, food delivery.
USER_TYPES = {
    1: "业主",
    2: "家属",
    3: "租客",
    4: "访客",
    5: "物业",
    6: "快递",
    7: "外卖",
}

# Credentials: card (two codes), plate, fingerprint, face, QR code, Bluetooth, passcode, NFC.
CREDENTIALS = {
    2: "卡片",
    3: "卡片",
    5: "车牌",
    6: "指纹",
    7: "人脸",
    8: "二维码",
    9: "蓝牙",
    10: "密码",
    12: "NFC",
}

# Fee types: monthly parking, reserved space, property fee, temporary parking (two codes), prepayment.
TEMPORARY_PARKING_FEE = "临时停车"
FEE_TYPES = {
    1: "月保停车",
    2: "固定车位",
    3: "物业缴费",
    4: TEMPORARY_PARKING_FEE,
    5: "预缴",
    6: TEMPORARY_PARKING_FEE,
}

# Organisation units: group, branch, project.
UNIT_TYPES = {1: "集团", 2: "分公司", 3: "项目"}

# Stay duration buckets: under an hour, whole-hour ranges, and a day or more.
UNDER_AN_HOUR = "1小时内"
STAY_DURATION_BUCKETS = {
    range(1, 2): "1-2小时",
    range(2, 4): "2-4小时",
    range(4, 12): "4-12小时",
    range(12, 24): "12-24小时",
}
A_DAY_OR_MORE = "24小时以上"

# Time units in gate-reported stay durations: days, hours, minutes.
DAYS_UNIT = "天"
HOURS_UNIT = "小时"
MINUTES_UNITS = ("分钟", "分")

# Hour buckets for vehicle entries. Door access uses the same buckets, with a different label for the second.
ENTRY_HOUR_BUCKETS = {
    range(0, 8): "0-08点",
    range(8, 10): "08-10点",
    range(10, 12): "10-12点",
    range(12, 14): "12-14点",
    range(14, 18): "14-18点",
    range(18, 22): "18-22点",
    range(22, 24): "22-24点",
}
ACCESS_HOUR_BUCKETS = {**ENTRY_HOUR_BUCKETS, range(8, 10): "8-10点"}

# New-energy plates are longer than standard plates, and their third character identifies the powertrain.
STANDARD_PLATE_LENGTH = 7
NEW_ENERGY = "新能源"
CONVENTIONAL = "非新能源"
BATTERY_ELECTRIC = "纯电动"
HYBRID = "混合动力"
POWERTRAIN_BY_LETTER = {"D": BATTERY_ELECTRIC, "F": HYBRID}

# Province normalization: cities entered as provinces, full names of municipalities and autonomous regions
# (the first match is used), and suffixes that mark a name as complete.
PROVINCE_BY_CITY = {"深圳": "广东省"}
REGION_NAMES = {
    "北京": "北京市",
    "上海": "上海市",
    "天津": "天津市",
    "重庆": "重庆市",
    "内蒙古": "内蒙古自治区",
    "新疆": "新疆维吾尔自治区",
    "广西": "广西壮族自治区",
    "宁夏": "宁夏回族自治区",
    "西藏": "西藏自治区",
}
REGION_SUFFIXES = ("区", "省", "市")
PROVINCE_SUFFIX = "省"

# Door-open event descriptions, mapped to the credential used.
OPENED_BY_CARD = "刷卡开门"
DOOR_OPEN_METHODS = {
    OPENED_BY_CARD: "卡片",
    "指纹开门": "指纹",
    "人脸开门": "人脸",
    "二维码开门": "二维码",
    "蓝牙开门": "蓝牙",
    "密码开门": "密码",
    "NFC开门": "NFC",
}

# Barrier opening modes: plate recognition, card, code scan or manual release.
BARRIER_MODES = {
    "plate": "车牌识别",
    "card": "刷卡",
    "code": "扫码",
    "hand": "人工放行",
}

# Other source values: active card status, the vehicle type charged by tariff, and the clubhouse door name.
CARD_STATUS_NORMAL = "正常"
TEMPORARY_CAR = "临时车"
CLUBHOUSE_DOOR = "会所门禁"
