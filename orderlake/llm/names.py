"""Reference data for personal names: common names by gender, titles, and letters for generating synthetic names."""

from typing import NamedTuple


class ScriptNames(NamedTuple):
    """Name data for one script. Given names that are also common words, like Will or May, are deliberately excluded."""

    female_name: str
    male_name: str
    consonants: str
    vowels: str
    female_ending: str
    male_ending: str


SCRIPTS = {
    "LATIN": ScriptNames(
        female_name="alice amanda ana angela anna barbara beatriz camille carmen catherine charlotte chloé claire "
        "claudia elena elizabeth emily emma fatima fernanda giulia hannah helen ingrid isabel jane jennifer jessica "
        "julia karen katrin laura linda lisa lucía margaret maria maría marie mary monika nancy nathalie olivia "
        "patricia petra priya sabine sandra sarah sofia sophie susan ursula",
        male_name="ahmed alejandro andreas andrew anthony antonio carlos charles christopher daniel david diego "
        "edward françois george giovanni hans henry jacques james javier joão john jorge josé joseph juan jürgen "
        "kevin klaus louis lucas luis manuel marco matthew michael miguel mohammed nicolas paul pedro peter "
        "philippe pierre rahul richard robert stefan steven thomas william wolfgang",
        consonants="bdfgklmnprstv",
        vowels="aeiou",
        female_ending="ina",
        male_ending="ardo",
    ),
    "CYRILLIC": ScriptNames(
        female_name="александра анастасия анна дарья екатерина елена ирина мария наталья оксана ольга светлана "
        "татьяна юлия",
        male_name="александр алексей андрей владимир дмитрий евгений иван игорь максим михаил николай павел пётр "
        "сергей",
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        female_ending="ина",
        male_ending="ислав",
    ),
    "GREEK": ScriptNames(
        female_name="αγγελική βασιλική γεωργία δήμητρα ειρήνη ελένη κατερίνα μαρία",
        male_name="βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος",
        consonants="βγδκλμνπρστ",
        vowels="αειο",
        female_ending="ίνα",
        male_ending="άκης",
    ),
}

# The most common Chinese surnames, titles that follow a name, and characters used in given names.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑"
HAN_TITLES = {"先生": "male_name", "女士": "female_name", "小姐": "female_name"}
HAN_GIVEN = {
    "female_name": "芳娜敏静丽艳娟霞秀英兰婷玲梅萍",
    "male_name": "伟强磊军勇杰涛超刚辉鹏峰斌浩宇",
}

# Titles that precede a name, keyed by the type of given name they imply.
TITLES = {
    "female_name": (
        "Mrs",
        "Ms",
        "Mme",
        "Mlle",
        "Madame",
        "Frau",
        "Sra",
        "Srta",
        "Señora",
        "г-жа",
        "κυρία",
    ),
    "male_name": (
        "Mr",
        "Sir",
        "Monsieur",
        "Herr",
        "Herrn",
        "Sr",
        "Señor",
        "г-н",
        "κύριος",
    ),
    "given_name": ("Dr", "Dra", "Prof"),
}

# Keywords that identify a sequence of capitalised words as a place or organisation name.
PLACE_WORDS = frozenset(
    "airport avenue bank church city college company corporation county fort foundation hospital hotel inc "
    "institute island lake las los ltd mount museum new north port republic river road saint san santa school "
    "south square street são united university".split()
)

# Determiners precede names of things, as in "the Apache License", but not personal names.
DETERMINERS = "a an the this our your der die das ein eine le la les un une el los las una".split()

# Suffixes that mark gender and grammatical case in Russian and Greek surnames.
SURNAME_ENDING = (
    r"(?:[оеё]в|ин)(?:а|у|ой|ым|е)?|ск(?:ий|ая|ого|ой|ому|ую|им)|ο[ςυ]|[ηα]ς?"
)
