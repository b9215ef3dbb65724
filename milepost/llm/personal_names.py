"""Reference data for detecting and generating personal names in each supported script."""

from typing import NamedTuple

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"


class Script(NamedTuple):
    """Name data for one writing system. Entries are lowercase; lists are space-separated and keyed by gender."""

    consonants: str
    vowels: str
    titles: dict[str, str]
    given_names: dict[str, str]
    given_endings: dict[str, str]
    family_endings: dict[str, str]


# Honorifics, common given names that are not also ordinary words, and typical name suffixes.
SCRIPTS = {
    "LATIN": Script(
        consonants="bcdfghjklmnprstvz",
        vowels="aeiou",
        titles={
            FEMALE: "mrs ms miss frau mme sra",
            MALE: "mr herr monsieur sr",
            UNKNOWN: "dr prof",
        },
        given_names={
            FEMALE: "alice ana anna barbara camille carmen claire elena elizabeth emily emma fatima hannah isabel "
            "jane jennifer julia laura linda lucia maria marie mary olivia patricia sarah sofia sophie susan ursula",
            MALE: "ahmed andrew antonio carlos daniel david diego george hans jacques james javier john jorge "
            "josé joseph juan klaus louis luis matthew michael miguel paul pedro peter pierre richard robert thomas",
        },
        given_endings={FEMALE: "a ina elle", MALE: "o an ert", UNKNOWN: "i en"},
        family_endings=dict.fromkeys(
            (FEMALE, MALE, UNKNOWN), "er ez ini ard erly ington"
        ),
    ),
    "CYRILLIC": Script(
        consonants="бвгдзклмнпрстф",
        vowels="аеиоу",
        titles={FEMALE: "госпожа г-жа", MALE: "господин г-н", UNKNOWN: "доктор"},
        given_names={
            FEMALE: "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна",
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        },
        given_endings={FEMALE: "ина ия", MALE: "ий ан", UNKNOWN: "я"},
        family_endings={FEMALE: "ова ева ина", MALE: "ов ев ин", UNKNOWN: "енко"},
    ),
    "GREEK": Script(
        consonants="βγδκλμνπρτφχ",
        vowels="αειο",
        titles={FEMALE: "κυρία", MALE: "κύριος", UNKNOWN: "δρ"},
        given_names={
            FEMALE: "αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία",
            MALE: "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης χρήστος",
        },
        given_endings={FEMALE: "ία ίνη", MALE: "ίας ίνος", UNKNOWN: "ί"},
        family_endings={FEMALE: "ίδου άκη", MALE: "ίδης άκης", UNKNOWN: "όγλου"},
    ),
}
