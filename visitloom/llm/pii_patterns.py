"""PII patterns: Java regular expressions for identifiers, and lists of names and titles."""

from typing import NamedTuple


class IdentifierFormat(NamedTuple):
    """One format of an identifier `kind`. Only `value` is replaced; the `lead` prefix and `tail` suffix are kept."""

    kind: str
    lead: str
    value: str
    tail: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"\p{XDigit}"
_HEXTET = _HEX + "{1,4}"
_MAILBOX = r"[\p{L}\p{N}._%+-]"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_SECRET_NAME = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']? ?"
)

# Prefilters: every identifier contains either one of these characters or this prefix.
IDENTIFIER_HINT_PATTERN = "[0-9@=:]"
KEY_PREFIX = "[Aa](?i:KIA)"

# If two formats match at the same position, the one listed first takes precedence.
IDENTIFIER_FORMATS = (
    IdentifierFormat(
        "email",
        f"(?<!{_MAILBOX})",
        rf"{_MAILBOX}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{0,8}}",
        r"\.\p{L}{2,24}",
    ),
    IdentifierFormat(
        "secret",
        _SECRET_NAME + r"(?:= ?[\"']?|: ?[\"']|: ?(?=\w{0,64}\d))",
        r"[^\s\"',;]{5,4095}[\p{L}\p{N}]",
    ),
    IdentifierFormat("secret", KEY_PREFIX, "[0-9A-Za-z]{16}"),
    IdentifierFormat(
        "secret",
        "gh[pousr]_|sk-|xox[abp]-|Bearer ",
        r"(?=[\w.-]{0,64}\d)[\w.-]{19,4095}\w",
    ),
    IdentifierFormat(
        "ipv4", r"(?<!\d\.)", rf"(?:{_OCTET}\.){{3}}{_OCTET}", r"(?!\.\d)"
    ),
    IdentifierFormat(
        "ipv6",
        "",
        f"(?:{_HEXTET}:){{7}}{_HEXTET}|{_HEX}{{4}}(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}}",
    ),
    IdentifierFormat("mac", "", f"(?:{_HEX}{{2}}:){{5}}{_HEX}{{2}}"),
    IdentifierFormat("iban", "", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?"),
    IdentifierFormat(
        "card", "", r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{15,19}"
    ),
    IdentifierFormat("ssn", "", r"\d{3}-\d{2}-\d{4}"),
    IdentifierFormat(
        "phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    IdentifierFormat(
        "phone", r"\+(?:\d{1,3}[ .-]|\d)", r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}"
    ),
)

# For these kinds, spaces and punctuation are only formatting: mentions with the same digits are the same entity.
GROUPED_KINDS = ("iban", "card", "ssn", "phone")

# Titles keyed by implied gender. Han titles follow the name; all others precede it.
TITLES = {
    "female": (
        "Mrs",
        "Ms",
        "Miss",
        "Frau",
        "Madame",
        "Mme",
        "Señora",
        "Sra",
        "Госпожа",
        "Κυρία",
        "女士",
        "小姐",
    ),
    "male": (
        "Mr",
        "Sir",
        "Herr",
        "Monsieur",
        "Señor",
        "Sr",
        "Господин",
        "Κύριος",
        "先生",
    ),
    "unknown": ("Dr", "Prof", "Доктор", "博士"),
}

# Common given names by script and gender. Surrogates are drawn from these; `pii_names` adds detection-only names.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Isabel Jane Jennifer Julia Laura Linda Lucía "
        "Maria Marie Mary Monika Olivia Patricia Sarah Sophie Susan"
    ),
    ("Latin", "male"): (
        "Andrew Antonio Carlos Charles Daniel David François George Hans James John Joseph Juan Klaus Luis Matthew "
        "Michael Miguel Paul Peter Pierre Richard Robert Thomas William"
    ),
    ("Cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    ("Cyrillic", "male"): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος",
    ("Han", "female"): "芳 娜 静 丽 秀英 玉兰",
    ("Han", "male"): "伟 强 磊 勇 建国 志明",
}

# Common family names by script. The feminine form, if any, follows the slash.
FAMILY_NAMES = {
    "Latin": (
        "Baker Becker Bernard Brown Clark Davis Dubois Evans Fischer García Hoffmann Johnson Laurent López Martin "
        "Miller Moreau Romero Rossi Schmidt Smith Taylor Torres Wagner Walker Wilson"
    ),
    "Cyrillic": "Волков/Волкова Иванов/Иванова Козлов/Козлова Петров/Петрова Попов/Попова Смирнов/Смирнова",
    "Greek": "Βλάχος/Βλάχου Μακρής/Μακρή Παπαδάκης/Παπαδάκη Παπαδόπουλος/Παπαδοπούλου",
    "Han": "王 李 张 刘 陈 杨 黄 赵 吴 周",
}

# First and last letter of the range that each script's replacement letters are drawn from. Other scripts use a-z.
LETTER_RANGES = {
    "Cyrillic": "ая",
    "Greek": "αρ",
    "Arabic": "اغ",
    "Hebrew": "את",
    "Devanagari": "कह",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Hangul": "가갿",
    "Han": "一乿",
}
