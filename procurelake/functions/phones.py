"""Phone numbers in E.164 form, using the row's country as the default region.

This is a rule-based approximation of a full numbering-plan library: every country
has a calling code, an international dialling prefix, a trunk prefix and a range of
national number lengths. A number is kept when it is plausible for its calling code
(its national part has a possible length); it is not checked against assigned ranges.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Countries by calling code, as ITU-T E.164 assigns them. The row of a prefix holds the
# codes that end in 0 to 9; '--' is free, spent on longer codes, or not a country's.
CALLING_CODES = {
    "": "-- US -- -- -- -- -- RU -- --",
    "2": "EG -- -- -- -- -- -- ZA -- --",
    "3": "GR NL BE FR ES -- HU -- -- IT",
    "4": "RO CH -- AT GB DK SE NO PL DE",
    "5": "-- PE MX CU AR BR CL CO VE --",
    "6": "MY AU ID PH NZ SG TH -- -- --",
    "8": "-- JP KR -- VN -- CN -- -- --",
    "9": "TR IN PK AF LK MM -- -- IR --",
    "21": "-- SS MA DZ -- -- TN -- LY --",
    "22": "GM SN MR ML GN CI BF NE TG BJ",
    "23": "MU LR SL GH NG TD CF CM CV ST",
    "24": "GQ GA CG CD AO GW IO -- SC SD",
    "25": "RW ET SO DJ KE TZ UG BI MZ --",
    "26": "ZM MG RE ZW NA MW LS BW SZ KM",
    "29": "SH ER -- -- -- -- -- AW FO GL",
    "35": "GI PT LU IE IS AL MT CY FI BG",
    "37": "LT LV EE MD AM BY AD MC SM --",
    "38": "UA RS ME XK -- HR SI BA -- MK",
    "42": "CZ SK -- LI -- -- -- -- -- --",
    "50": "FK BZ GT SV HN NI CR PA PM HT",
    "59": "GP BO GY EC GF PY MQ SR UY CW",
    "67": "TL -- NF BN NR PG TO SB VU FJ",
    "68": "PW WF CK NU -- WS KI NC TV PF",
    "69": "TK FM MH -- -- -- -- -- -- --",
    "85": "KP -- HK MO -- KH LA -- -- --",
    "88": "BD -- -- -- -- -- TW -- -- --",
    "96": "MV LB JO SY IQ KW SA YE OM --",
    "97": "PS AE IL BH QA BT MN NP -- --",
    "99": "-- -- TJ TM AZ GE KG -- UZ --",
}

# Countries that use another country's calling code and dialling rules.
SHARED_CODES = {
    "US": "AG AI AS BB BM BS CA DM DO GD GU JM KN KY LC MP MS PR SX TC TT UM VC VG VI",
    "RU": "KZ", "GB": "GG IM JE PN", "IT": "VA", "NO": "BV SJ", "AU": "CC CX", "FI": "AX", "MA": "EH",
    "RE": "TF YT", "GP": "BL MF", "CW": "AN BQ", "FK": "GS", "NF": "AQ HM",
}

# What is dialled before a foreign number, where it isn't 00.
INTERNATIONAL_PREFIXES = {
    "011": "US", "010": "JP", "0011": "AU", "810": "RU BY TM", "001": "GY HK KH KR SG TH ID", "002": "TW", "119": "CU", "000": "KE TZ UG", "009": "NG",
}

# What is dialled before a number of the same country, where it isn't 0. In countries
# without such a digit, a leading zero belongs to the number.
TRUNK_PREFIXES = {
    "1": "US", "8": "RU BY TM", "06": "HU",
    "": "AD BF BH BI BJ BT BW BZ CG CI CL CM CR CV CY CZ DJ DK EE ES FJ FO GI GL GM GN GQ GR GT HK HN HT IS IT KI KM KW"
    " LS LU LV MC ML MO MR MT MU MV MX MZ NC NE NI NO NR NU OM PA PF PG PL PT PW QA SB SC SG SM SN SR ST SV TD TG TL TN TO TV VU WS",
}

# Possible lengths of national numbers. Other countries get what E.164 leaves open.
NATIONAL_LENGTHS = {
    (4, 13): "AT", (5, 15): "DE", (6, 12): "IT", (7, 10): "GB", (7, 12): "CN", (7, 13): "SE", (8, 9): "BE", (8, 11): "BR", (8, 10): "KP", (8, 12): "IN", (8, 13): "JP",
    (8, 8): "CR DK GT HK HN LT NI NO SV", (9, 9): "CH CZ ES FR MA NL PL PT SK UA", (10, 10): "GR MX RU US",
}
ANY_LENGTH = (4, 12)


def _by_country(values: dict) -> dict:
    return {country: value for value, countries in values.items() for country in countries.split()}


@lru_cache(maxsize=1)
def dialling_rules() -> dict[str, tuple[str, str, str, int, int]]:
    """By ISO country: calling code, international prefix, trunk prefix, national lengths."""
    abroad, trunk, lengths = map(_by_country, (INTERNATIONAL_PREFIXES, TRUNK_PREFIXES, NATIONAL_LENGTHS))
    rules = {}
    for prefix, row in CALLING_CODES.items():
        for digit, country in enumerate(row.split()):
            if country != "--":
                code = f"{prefix}{digit}"
                low, high = lengths.get(country, (ANY_LENGTH[0], min(ANY_LENGTH[1], 15 - len(code))))
                rules[country] = (code, abroad.get(country, "00"), trunk.get(country, "0"), low, high)
    return rules | {other: rules[country] for country, others in SHARED_CODES.items() for other in others.split()}


# Extension suffixes such as 'ext. 40', 'x12' or '#3'.
_EXTENSION = r"(?i)[\s,;]*(ext\.?|extension|x|#)\s*[0-9]+\s*$"
# Characters a written number may contain besides digits.
_ALLOWED = r"^\+?[0-9 ()./\-]+$"


def _is_plausible(digits: Column) -> Column:
    """Whether calling code and national number together have a possible length.

    Looks up the first three digits in a table in which each place holds the lengths of
    the longest calling code that it starts with.
    """
    bounds = {code: (len(code) + low, len(code) + high) for code, _, _, low, high in dialling_rules().values()}
    longest = [next((bounds[p[:n]] for n in (3, 2, 1) if p[:n] in bounds), (1, 0)) for p in (f"{i:03d}" for i in range(1000))]
    place = F.substring(digits, 1, 3).try_cast("int")
    low, high = (F.get(F.split(F.lit(" ".join(str(b[side]) for b in longest)), " "), place).cast("int") for side in (0, 1))
    return F.length(digits).between(low, high)


def normalize_phone(phone: Column | str, region: Column | str) -> Column:
    """E.164 text (``+33123456789``) or NULL.

    NULL when the phone is blank, when the region is NULL (even for ``+...``
    numbers), when it holds letters or stray symbols, when its calling code is
    no country's, or when the national part has an impossible length.
    """
    p = F.col(phone) if isinstance(phone, str) else phone
    r = F.upper(F.trim(F.col(region) if isinstance(region, str) else region))
    text = F.regexp_replace(F.trim(p.cast("string")), _EXTENSION, "")
    # A trunk zero in brackets, as in +44 (0)20, is not dialled from abroad.
    text = F.regexp_replace(text, r"^(\+[0-9 ]+)\(0\)", "$1")
    digits = F.regexp_replace(text, r"[^0-9]", "")

    # One constant map, so a row's country is looked up once.
    table = " ".join(f"{country}:{code}/{abroad}/{trunk}" for country, (code, abroad, trunk, _, _) in dialling_rules().items())
    rule = F.split(F.element_at(F.str_to_map(F.lit(table), F.lit(" "), F.lit(":")), r), "/")
    cc, intl, trunk = (F.get(rule, F.lit(i)) for i in range(3))

    national = F.when(
        (F.length(trunk) > 0) & F.startswith(digits, trunk), F.substr(digits, F.length(trunk) + 1)
    ).otherwise(digits)
    # Full international digits: '+' numbers as written, numbers dialled with the
    # region's international prefix without it, national numbers behind their code.
    full = (
        F.when(F.startswith(text, F.lit("+")), digits)
        .when(F.startswith(digits, intl), F.substr(digits, F.length(intl) + 1))
        # Many write 00 for '+', whatever their own region dials.
        .when(F.startswith(digits, F.lit("00")), F.substr(digits, F.lit(3)))
        .otherwise(F.concat(cc, national))
    )

    ok = r.isNotNull() & cc.isNotNull() & text.rlike(_ALLOWED) & _is_plausible(full)
    return F.when(ok, F.concat(F.lit("+"), full))
