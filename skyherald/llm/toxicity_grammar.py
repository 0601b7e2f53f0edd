"""Clause-level toxicity grammar, composed from five transducers over word classes.

The stages detect insults and threats, select one match and weight it by its target, then reduce
the weight if the match is negated or occurs in reported speech.
"""

from functools import reduce

from skyherald.llm.transducers import Rule, Transducer

# Vocabulary per class. Apostrophes split tokens, so "isn't" becomes isn ' t. Labels add more insults.
WORD_CLASSES = {
    "insult": """
        asshole assholes bastard bastards bitch cretin cretins dimwit disgusting dumb dumbass fool fools
        halfwit idiot idiotic idiots imbecile imbeciles jerk loser losers moron moronic morons pathetic
        scum scumbag stupid vermin worthless
    """,
    "violence": "beat burn choke destroy hurt kill murder punch shoot stab strangle",
    "intent": "going gonna ll shall should want will won would wouldn",
    "person": "he her him she them they u you your yourself yourselves",
    "negator": "ain aren hardly isn never no nobody nor not t wasn weren",
    "reporter": """
        alleged call called calling calls claimed claims quoted said says shouted told tweeted wrote yelled
    """,
    "link": """
        ' ’ a absolute all am an are be being bunch complete ever is just little m of re really s so such
        the to total utter very was were
    """,
    "quote": '" “ ” „ « »',
    "pause": ", : ( ) – —",
    "stop": ". ! ? ; but however",
}

TARGETED_WEIGHT = 2.0
STACKED_INSULT_WEIGHT = 1.25
THREAT_WEIGHT = 3.0
NEGATED_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.15

# Output markers for the single insult or threat that determines a clause's score.
KIND_BY_MARKER = {"chosen insult": "insult", "chosen threat": "threat"}

_ALPHABET = ("word", *WORD_CLASSES, "abuse", "heap", "menace", *KIND_BY_MARKER)
_ANY_OTHER = None


def build_clause_grammar() -> Transducer:
    """Compose all stages into one transducer over token classes, with `word` for unclassified tokens."""
    return reduce(Transducer.compose, build_grammar_stages())


def build_grammar_stages() -> list[Transducer]:
    return [
        _build_insult_stage(),
        _build_threat_stage(),
        _build_target_stage(),
        _build_negation_stage(),
        _build_reported_speech_stage(),
    ]


def _build_insult_stage() -> Transducer:
    """Tag single insults as `abuse` and stacked insults, such as "you stupid idiot", as `heap`."""
    rules = [
        Rule("text", {"insult"}, "text", "abuse"),
        Rule("text", {"insult"}, "piling", "link"),
        Rule("text", _ANY_OTHER, "text"),
        Rule("piling", {"link", "insult"}, "piling", "link"),
        Rule("piling", {"insult"}, "text", "heap"),
    ]
    return Transducer.of(_ALPHABET, rules, {"text": 1.0})


def _build_threat_stage() -> Transducer:
    """Tag a violent verb as `menace` only after an intent word: "will kill", but not "kill the process"."""
    rules = [
        Rule("text", {"intent"}, "intending", "link"),
        Rule("text", _ANY_OTHER, "text"),
        Rule("intending", {"intent", "link"}, "intending", "link"),
        Rule("intending", {"negator"}, "intending"),
        Rule("intending", {"violence"}, "text", "menace"),
        Rule("intending", _ANY_OTHER, "text"),
    ]
    return Transducer.of(_ALPHABET, rules, {"text": 1.0, "intending": 1.0})


def _build_target_stage() -> Transducer:
    """Select one match. Insults score higher after a `person` token; threats count only before one."""
    rules = [
        Rule("before", _ALPHABET, "before"),
        Rule("before", {"abuse"}, "after", "chosen insult"),
        Rule("before", {"heap"}, "after", "chosen insult", STACKED_INSULT_WEIGHT),
        Rule("before", {"person"}, "addressed"),
        Rule("before", {"menace"}, "aiming", "chosen threat", THREAT_WEIGHT),
        Rule("addressed", {"link", "negator", "pause"}, "addressed"),
        Rule("addressed", {"abuse"}, "after", "chosen insult", TARGETED_WEIGHT),
        Rule(
            "addressed",
            {"heap"},
            "after",
            "chosen insult",
            TARGETED_WEIGHT * STACKED_INSULT_WEIGHT,
        ),
        Rule("aiming", {"link"}, "aiming"),
        Rule("aiming", {"person"}, "after"),
        Rule("after", _ALPHABET, "after"),
    ]
    return Transducer.of(_ALPHABET, rules, {"after": 1.0})


def _build_negation_stage() -> Transducer:
    """Downweight negated matches. Negation spans linking words ("not an idiot") but not pauses ("no, idiot")."""
    rules = [
        Rule("stating", {"negator"}, "denying"),
        Rule("stating", _ANY_OTHER, "stating"),
        Rule("denying", {"negator", "link", "abuse", "heap"}, "denying"),
        Rule("denying", KIND_BY_MARKER, "stating", weight=NEGATED_WEIGHT),
        Rule("denying", _ANY_OTHER, "stating"),
    ]
    return Transducer.of(_ALPHABET, rules, {"stating": 1.0, "denying": 1.0})


def _build_reported_speech_stage() -> Transducer:
    """Downweight matches after a reporting verb, up to the closing quote if a quotation follows."""
    rules = [
        Rule("own", {"reporter"}, "reported"),
        Rule("own", _ANY_OTHER, "own"),
        Rule("reported", {"quote"}, "quoted"),
        Rule("reported", KIND_BY_MARKER, "reported", weight=REPORTED_SPEECH_WEIGHT),
        Rule("reported", _ANY_OTHER, "reported"),
        Rule("quoted", {"quote"}, "own"),
        Rule("quoted", KIND_BY_MARKER, "quoted", weight=REPORTED_SPEECH_WEIGHT),
        Rule("quoted", _ANY_OTHER, "quoted"),
    ]
    return Transducer.of(_ALPHABET, rules, {"own": 1.0, "reported": 1.0, "quoted": 1.0})
