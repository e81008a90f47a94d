"""Per-script word lists and alphabets for detecting personal names and generating surrogates."""

from __future__ import annotations

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane "
        "Jennifer Jessica Julia Karen Laura Linda Lucía Maria Marie Mary Olivia Patricia Priya Sarah Sophie Susan"
    ),
    ("Latin", "male"): (
        "Ahmed Andrew Antonio Carlos Charles Daniel David François George Hans James Javier John José Joseph Juan "
        "Klaus Luis Matthew Michael Miguel Mohammed Paul Peter Pierre Richard Robert Stefan Thomas William"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία",
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
}

# Honorifics that precede a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Family name suffixes that indicate gender or origin. Surrogates preserve them.
FAMILY_NAME_SUFFIXES = (
    "dóttir son ová ova ov ska ski ева ев ина ин ова ов ская ский "
    "όπουλος οπούλου άκης άκη ίδης ίδου ος ου"
).split()

# Consonants and vowels used to generate synthetic words.
LETTERS = {
    "Latin": ("bdfghklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αεηιο"),
}
