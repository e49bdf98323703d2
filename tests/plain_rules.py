"""Plain-Python statements of the cleaning and parsing rules, used only to
check the Spark expressions value by value."""

import datetime as dt
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

ASCII_PUNCT = [chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) not in "<>\\|"]
EDGE = set("\t ") | set(ASCII_PUNCT) | {chr(c) for c in range(0xA1, 0xC0) if c != 0xAD} | set("ÆÇÐ×Øßæçð÷þŒƒ") | {"‘", "“"}
SPECIAL = {"Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe", "ß": "ss", "Ø": "O", "ø": "o", "Ð": "D", "ð": "d",
           "Đ": "D", "đ": "d", "Þ": "TH", "þ": "th", "Ł": "L", "ł": "l", "ı": "i"}
BASIC = [("Ã‘", "N"), ("Ã‰", "E"), ("Ã“", "O"), ("Ãº", "U"), ("Ã­", "I"), ("Ã±", "N")]
EXTENDED = BASIC + [("‰", "A"), ("¢", "O"), ("Ã³", "O")]


def trim(s, extra="", keep=""):
    if s is None:
        return None
    edge = (EDGE | set(extra)) - set(keep)
    i, j = 0, len(s)
    while i < j and s[i] in edge:
        i += 1
    while j > i and s[j - 1] in edge:
        j -= 1
    return s[i:j]


def repair(s, extended=False):
    if s is None:
        return None
    for a, b in EXTENDED if extended else BASIC:
        s = s.replace(a, b)
    return s


def fold_char(ch):
    if ch in SPECIAL:
        return SPECIAL[ch]
    if ord(ch) < 128:
        return ch
    nfd = unicodedata.normalize("NFD", ch)
    if nfd[0].isascii() and nfd[0].isalpha() and all(unicodedata.category(m).startswith("M") for m in nfd[1:]):
        return nfd[0]
    return ch


def fold(s):
    return None if s is None else "".join(fold_char(c) for c in s)


def seps(s):
    return s.replace("/", " ").replace("-", " ").replace("_", " ")


def clean_code(s, extra=""):
    return None if s is None else fold(repair(trim(s.upper(), extra)))


def clean_text(s):
    s = "" if s is None else s
    return fold(seps(repair(trim(s.upper()), True)).replace(".", "").replace(",", ""))


def clean_text_ascii_first(s):
    s = "" if s is None else s
    return seps(trim(fold(s.upper()), "<>")).replace(".", "").replace(",", "")


def clean_text_nfkd(s):
    s = "" if s is None else s
    t = trim(unicodedata.normalize("NFKD", s.upper()), "<>").replace("‰", "A").replace("¢", "O")
    t = seps(t).replace(".", "").replace(",", "")
    return "".join(c for c in t if unicodedata.category(c) != "Mn")


def clean_email(s):
    return None if s is None else fold(seps(repair(trim(s.upper(), keep="@"), True)))


def clean_phone(s):
    if s is None:
        return None
    if len(s) < 2:
        return ""
    for sep in [",", ";", "/", "Y", "EXT"]:
        if sep in s:
            s = s.split(sep, 1)[1]
            break
    return "".join(c for c in s.upper() if c not in "ABCDEFGHIJKLMNÑOPQRSTUVWXYZ")


def clean_postal_code(s):
    c = clean_code(s)
    if c is None:
        return None
    return "" if len(c) < 2 else c[:5]


def to_decimal(s, scale):
    if s is None or not re.fullmatch(r"\s*[+-]?[0-9]+(\.[0-9]+)?\s*", s):
        return None
    try:
        return Decimal(s.strip()).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def parse_date(s, fmt):
    shapes = {"dd/MM/yyyy": (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y"), "MM/dd/yyyy": (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"),
              "dd/MM/yy": (r"\d{2}/\d{2}/\d{2}", None)}
    shape, pyfmt = shapes[fmt]
    if s is None or not re.fullmatch(shape, s):
        return None
    try:
        if pyfmt:
            return dt.datetime.strptime(s, pyfmt).date()
        d, m, y = s.split("/")
        return dt.date(2000 + int(y), int(m), int(d))
    except ValueError:
        return None


def markup(sale, cost):
    if sale == 0 or cost == 0:
        return Decimal("0.0000")
    if sale is None or cost is None:
        return None
    x = (float(sale) / float(cost) - 1.0) * 100.0
    if sale < 0:
        x = -x
    return Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
