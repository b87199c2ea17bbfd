"""English idioms, degree modifiers and negations used in sentiment scoring."""

# Idioms and their valence in tenths. Zero marks a neutral phrase that contains sentiment words.
IDIOMS = {
    "bad ass": 15,
    "break a leg": 20,
    "cut the mustard": 20,
    "dumpster fire": -28,
    "fed up": -20,
    "hand to mouth": -20,
    "kiss of death": -15,
    "let down": -18,
    "no problem": 12,
    "no worries": 12,
    "on cloud nine": 30,
    "over the moon": 30,
    "piece of cake": 15,
    "rip off": -22,
    "sick and tired": -25,
    "spot on": 20,
    "thanks for nothing": -22,
    "the bomb": 30,
    "the last straw": -20,
    "the shit": 30,
    "to die for": 30,
    "top notch": 27,
    "under the weather": -15,
    "waste of time": -24,
    "yeah right": -20,
}

# Amount by which a degree modifier raises or lowers the intensity of the following words.
DEGREE_BOOST = 0.293

INTENSIFIERS = ("a whole lot", "by far", "way too")
DIMINISHERS = (
    "a bit",
    "a little",
    "a little bit",
    "just enough",
    "kind of",
    "more or less",
    "sort of",
)
DEGREE_MODIFIERS = dict.fromkeys(INTENSIFIERS, DEGREE_BOOST) | dict.fromkeys(
    DIMINISHERS, -DEGREE_BOOST
)

# Valence multiplier for words that follow a negation.
NEGATION_FACTOR = -0.74

# Words and phrases that negate what follows.
NEGATIONS = (
    "anything but",
    "by no means",
    "despite",
    "far from",
    "least",
    "no",
    "no longer",
    "none",
    "nope",
    "not at all",
    "nothing",
    "nowhere",
    "rarely",
    "seldom",
)

# Verb stems that precede "n't" in negative contractions. The apostrophe is often omitted.
CONTRACTED_VERBS = (
    "ai are ca could dare did do does had has have is might must need ought sha should was were"
    " wo would"
).split()

# Phrases that contain a negation word but do not negate, and the multiplier to apply instead.
PSEUDO_NEGATIONS = {
    "at least": 1.0,
    "never so": 1.25,
    "never this": 1.25,
    "no doubt": 1.0,
    "not only": 1.0,
    "nothing but": 1.0,
    "very least": 1.0,
    "without a doubt": 1.0,
    "without doubt": 1.0,
}

# All terms that scale the valence of the following words.
VALENCE_MULTIPLIERS = {
    **dict.fromkeys(NEGATIONS, NEGATION_FACTOR),
    **{
        verb + suffix: NEGATION_FACTOR
        for verb in CONTRACTED_VERBS
        for suffix in ("n't", "nt")
    },
    **PSEUDO_NEGATIONS,
}
