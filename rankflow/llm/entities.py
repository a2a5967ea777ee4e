"""Java regular expressions and word lists for detecting personal data (PII): identifiers and names."""

from __future__ import annotations

from collections.abc import Mapping

# Common given names by script and gender. A name's surrogate is drawn from the same list.
GIVEN_NAMES = {
    "latin female": (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Chloé Claire Elena Elizabeth Emily Emma Fatima Greta "
        "Hannah Isabel Jane Jennifer Julia Laura Linda Lucía Maria Marie Mary Olivia Patricia Priya Sarah Sophie Susan"
    ),
    "latin male": (
        "Ahmed Andrew Antonio Carlos Charles Daniel David Diego François George Hans Henry Jacques James Javier John "
        "José Joseph Juan Klaus Lukas Matthew Michael Miguel Mohammed Paul Peter Pierre Richard Robert Thomas William"
    ),
    "cyrillic female": "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    "cyrillic male": "Александр Алексей Андрей Борис Владимир Дмитрий Иван Игорь Михаил Николай Павел Сергей",
    "greek female": "Αικατερίνη Αναστασία Βασιλική Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
    "greek male": "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Gendered family name suffixes, which are preserved in the surrogate.
GENDERED_ENDING = (
    "(?<=..)(?:[оеё]ва?|ина?|ск(?:ая|ий)|[ηάαο]ς|ου|ovic|ov[aá]?|eva?|sk[ai])$"
)

# Replacement alphabets by character class. The first matching class applies.
ALPHABETS = {
    "[0-9]": "0123456789",
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    r"\p{IsLatin}": "bcdfghklmnprstvz",
    "[аеёиоуыэюяіїє]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстх",
    "[αεηιουωάέήίόύώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华文平安林",
    r"\p{IsHiragana}": "かきくさしすたちなにまみ",
    r"\p{IsKatakana}": "カキクサシスタチナニマミ",
    r"\p{IsHangul}": "김이박최정강민서지현수영",
    r"\p{IsArabic}": "بتجدرسعفكلمن",
    r"\p{IsHebrew}": "בגדהזחלסקרשת",
}

# Credential prefixes that identify the issuer and are preserved in the surrogate.
SECRET_PREFIX = "AKIA|ASIA|gh[pousr]_|xox[abprs]-|[sr]k_(?:live|test)_|sk-"
COUNTRY_CODE = r"\+(?:[17]|\d{3}(?=\D)|\d{2})"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Matched in this order. Every quantifier is bounded, so search time is linear on any input.
IDENTIFIERS = {
    "email": r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
    "ip": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,5}(?:[ .-]?\d{2,4}){1,4}"
    ),
    "secret": rf"(?:{SECRET_PREFIX})[\w-]{{16,200}}|(?=[a-fA-F]{{0,31}}\d)\p{{XDigit}}{{32,128}}",
}

_TITLE = r"(?:Mrs?|Ms|Dr|Prof|Sra?|Srta|Mme|Mlle)\.?|Miss|Herr|Frau|Monsieur|Madame|Señora?|Господин|Госпожа"
_NAME = r"\p{Lu}(?:'\p{Lu})?\p{L}{1,40}"


def whole_word(pattern: str) -> str:
    """Wrap a pattern so that it matches only when not adjacent to a letter or digit."""
    return rf"(?<![\p{{L}}\d])(?:{pattern})(?![\p{{L}}\d])"


IDENTIFIER = whole_word("|".join(IDENTIFIERS.values()))
CAPITALISED_WORD = whole_word(_NAME)


def person_pattern(given_names: Mapping[str, str]) -> str:
    """Build a regex for 1-3 capitalised words after a title, or 1-2 after a known given name. Group 1 is the name."""
    given_name = "|".join(" ".join(given_names.values()).split())
    next_name = f"(?:[ -](?!(?:{_TITLE}) ){_NAME})"
    context = f"(?:(?:{_TITLE}) ){{1,3}}|(?=(?:{given_name}){next_name})"
    return r"(?=\p{Lu})" + whole_word(f"(?:{context})({_NAME}{next_name}{{0,2}})")
