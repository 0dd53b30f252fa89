"""Reference data for detecting and pseudonymising person names."""

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Isabel Jane Jennifer"
        " Julia Laura Linda Lucía Maria Marie María Mary Olivia Sarah Sophie Susan Ursula"
    ),
    ("Latin", "male"): (
        "Antonio Bob Carlos Daniel David François Hans James Javier John José Juan Klaus Louis"
        " Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    ("Cyrillic", "male"): (
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Пётр Сергей"
    ),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Honorifics: a capitalised word that follows one is treated as a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Surname suffixes that indicate gender.
GENDERED_ENDINGS = (
    "dóttir ová ska ski ев ева ин ина ов ова ская ский άς ής ας η ης ος ου".split()
)

# Consonants and vowels used to generate synthetic surnames, by script.
SYLLABLE_LETTERS = {
    "Latin": ("bdfghklmnprstvw", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζκλμνπρτφ", "αειο"),
}
