"""Word lists (gazetteers) used as features for PII detection. No list determines a label on its own."""

from __future__ import annotations

# Common English, German, Spanish and French given names.
GIVEN_NAMES = (
    "Adam Alice Amy Andrew Ann Anthony Barbara Ben Bill Bob Brian Carol Charles Chris Daniel David Dawn Donald Edward "
    "Elizabeth Emily Emma Eric Frank George Grace Harry Helen Henry Holly Jack James Jane Jennifer Jessica Jim Joe "
    "John Joseph Karen Kate Kevin Linda Lisa Margaret Mark Mary Matthew Max Michael Mike Nancy Nick Oliver Patricia "
    "Paul Rachel Ray Richard Robert Robin Rose Ruth Sam Sarah Scott Steven Susan Thomas Tim Tom Victor William "
    "Andreas Anna Hans Jürgen Katrin Klaus Lukas Monika Peter Petra Sabine Stefan Ursula Wolfgang "
    "Antonio Carlos Carmen Francisco Isabel Javier José Juan Laura Lucía Luis Manuel Maria María Miguel Pedro "
    "Camille Catherine Claire François Jacques Jean Julie Louis Marie Michel Nathalie Philippe Pierre Sophie"
).split()

# Common family names in the same languages, especially those that are also ordinary words.
FAMILY_NAMES = (
    "Adams Baker Bell Black Brooks Brown Butler Carter Clark Cook Cooper Davis Fisher Foster Fox Gray Green Hall Hill "
    "Hunt Hunter Jackson Johnson Jones King Lee Long Martin Mason Miller Moore Parker Porter Price Reed Smith Stone "
    "Taylor Turner Walker Ward White Williams Wilson Wood Young "
    "Fischer Müller Schmidt Weber García González López Rodríguez Bernard Dubois Moreau Petit"
).split()

# Particles that appear between a given name and a family name.
NAME_PARTICLES = "al bin da de del den der des di du la van von".split()

# Street types, which follow the street name in English and precede it in Spanish, French and Italian.
STREET_SUFFIXES = (
    "Street Road Avenue Lane Drive Boulevard Way Court Place Terrace Close Square Crescent Parkway St Rd Ave Blvd"
).split()
STREET_PREFIXES = "Calle Avenida Plaza Paseo Rue Via".split()

# Words indicating that adjacent capitalised words name an organisation or a place.
ORGANISATION_WORDS = (
    "Inc Ltd LLC GmbH Corp Corporation Company Group Bank University College Institute Foundation Association Society "
    "Hospital Museum Press Systems Software Technologies Labs Project License Licence Act Award Festival Hotel "
    "City County Valley River Island Islands Airport Station"
).split()
PLACE_PREFIXES = "San Santa Los Las Saint New North South East West Lake Mount Port Fort Cape".split()

CALENDAR_WORDS = (
    "January February March April May June July August September October November December "
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
).split()

FUNCTION_WORDS = (
    "a about after all also an and any are as be because been before but by can did do each for from had has have he "
    "her here his how i if in into it its my no not now of on one or our she since so some than that the their then "
    "there these they this today until we were what when where which while who will with yesterday you your"
).split()

# Words that only link a cue to its value, as in "call me at".
LINKING_WORDS = "is was at on me us him to number ist es est".split()

# Cue words, in order: names (in any case), titles and salutations, passwords, API keys, phones, IDs and birth dates.
CUE_CLASSES = (
    "name surname patient customer author employee applicant tenant holder signed attn llamo heiße appelle".split(),
    "mr mrs ms miss dr prof professor herr frau sr sra madame monsieur dear hi hello regards sincerely".split(),
    "password passwd pwd passphrase passwort contraseña passe".split(),
    "token key apikey secret bearer".split(),
    "call ring dial phone telephone tel fax mobile cell telefon teléfono téléphone".split(),
    "ssn security passport dni insurance id".split(),
    "born birth birthday birthdate dob geboren geburtsdatum nacimiento naissance".split(),
)

WORD_CLASSES = (
    *CUE_CLASSES,
    LINKING_WORDS,
    FUNCTION_WORDS,
    GIVEN_NAMES,
    FAMILY_NAMES,
    NAME_PARTICLES,
    STREET_SUFFIXES,
    STREET_PREFIXES,
    ORGANISATION_WORDS,
    PLACE_PREFIXES,
    CALENDAR_WORDS,
)
