"""Small tables of edge-case rows. All messages, emails and names are synthetic test data."""

from __future__ import annotations

import math

from tests.helpers import at_hour

TEXTS = [
    "WIN the prize: £100, £100 or 5€ now! Call 0800123",
    "Meeting Anna for lunch, don't be late",
    "",
    " \t\u00a0\n",
    None,
    "NA",
    "null",
    'She said "hi", \\ then\r\nleft\rhere\n',
    "4you b4 a²b 44you a1b2 x_y 7 $5 $5€ $$ $abc 12a4 ½½½ ١٢٣ 三百五 ⅫⅫ5",
    "ΟΔΟΣ ΟΔΟΣ.Α İstanbul cafe\u0301 café ẞ 😀 _𝐀b 𠀀123 12𠀀x",
    "win win win win prize\x1fprizes\u2028winning",
    "lunch meeting tomorrow at the office",
    "free prize " * 90,
    "relational " + "ab" * 1500 + "ing",
    "#lunch, with a comma,",
]

MESSAGES = [
    (2**40 - 7 * i, text, kind, label)
    for i, (text, kind, label) in enumerate(
        [
            *((text, "sms", int(i % 4 == 0)) for i, text in enumerate(TEXTS)),
            *((TEXTS[0], "sms", 1),) * 9,
            (TEXTS[0].lower(), "sms", 1),
            (TEXTS[0], "email", 1),
            (TEXTS[0], "sms", 0),
            (TEXTS[1], None, 0),
            (TEXTS[1], None, 0),
            (TEXTS[11], "sms", None),
            (TEXTS[11], "sms", -1),
            (None, None, None),
            (None, None, None),
        ]
    )
] + [(-(2**63), "lowest id", "sms", 0), (2**63 - 1, "highest id", "sms", 0)]

HOLDOUT = [
    (i, text, "sms", (1, 0, 0, 1, 0, None, 0, -1)[i % 8])
    for i, text in enumerate(TEXTS)
]

UPDATES = [
    (1, 2**40, "win a prize", "sms", 1, at_hour(5)),
    (2, 2**40, "win a prize", None, 0, at_hour(5)),
    (3, 2**40, "late and older", "sms", 1, at_hour(1)),
    (4, 2**40, None, "sms", 1, at_hour(9)),
    (5, 11, "free lunch £9", "email", 1, at_hour(2)),
    (5, 11, "free lunch £9", "email", 1, at_hour(2)),
    (6, 12, "", "sms", 0, at_hour(3)),
    (7, 13, "no label", "sms", None, at_hour(3)),
    (8, 14, "free lunch £9", "email", 1, at_hour(2)),
]

INCOMING = 2 * [
    (
        i,
        text,
        ("sms", None)[i % 2],
        at_hour(i / 4 - 30) if i % 3 else None,
        at_hour(i / 4),
    )
    for i, text in enumerate([*TEXTS, TEXTS[0]])
]

SMS_LINES = [
    (i, f"texts_{i % 2}.zip", name, i + 1, line)
    for i, (name, line) in enumerate(
        [
            ("lines", b"ham\tSee  you\r\n"),
            ("lines", b"ham\tSee  you\n"),
            ("lines", b"spam\tSee  you"),
            ("lines", "\u00a0 spam\u2003\x1cWIN £5\u00a0\n".encode()),
            ("lines", "\ufeffspam\tmarked".encode()),
            ("lines", b"SPAM\tshouted"),
            ("lines", b"ham\tNA"),
            ("lines", "ham a\rb\u2028c 😀".encode()),
            ("lines", b"spam\t\n"),
            ("lines", b"\n"),
            ("lines", b"ham\tbroken \xff"),
            ("lines", b"ham\tsurrogate \xed\xa0\x80"),
            ("notes/readme", b"ham\tnot a message"),
        ]
    )
]

_ENSEMBLE_MODELS = ("extra_trees", "linear_svm", "poly_svm", "random_forest")
_LOGITS = (
    [0, 1],
    [2, 2],
    [1e30, -1e30],
    [math.nan, 1],
    [1],
    None,
    [-3, 4],
    [None, 1],
    [0, 1, 2],
)
_PROBABILITIES = (0.9, 0.9, 0.0, 1.0, math.nan, 1.5, None, 0.4, -0.0)
_MARGINS = (2.0, -0.0, 0.0, math.inf, -1.5, None, 0.25)

MODEL_OUTPUTS = [
    (i, name, predicted, probability, margin, logits, at_hour(5 * i))
    for i in (*range(17), 0, 1)
    for name, predicted, probability, margin, logits in (
        ("baseline", 0, None, None, None),
        ("transformer", None, None, None, _LOGITS[i % 9]),
        ("naive_bayes", (1, 0, 0, 7, 1)[i % 5], _PROBABILITIES[i % 9], None, None),
        *(
            (model, int((i + 1) % (3 + j % 3) == 1), None, _MARGINS[(i + j) % 7], None)
            for j, model in enumerate(_ENSEMBLE_MODELS)
            if i != 2 or j != 1
        ),
    )
] + [(1, "ham_only", 0, 0.2, None, None, at_hour(0))]

SAVED_FEATURES = [
    (name, feature, idf, weight)
    for name, scale in (("logistic_regression", 1.0), ("linear_svm", 0.5))
    for feature, idf, weight in (
        ("TF-IDF__win", 2.0, 3 * scale),
        ("TF-IDF__prize", 2.5, 3 * scale),
        ("TF-IDF__free prize", 3.0, scale),
        ("TF-IDF__lunch", 1.5, -4 * scale),
        ("TF-IDF__meet", 1.7, None),
        ("TF-IDF__café", None, -scale),
        ("Custom TF-IDF__[NUMBER]", 2.2, scale),
        ("Custom TF-IDF__[CURRENCY_OR_NUMBER]", 2.1, 2 * scale),
        ("Custom TF-IDF__[MASK]", 2.1, scale),
        ("length", 1.0, 9.0),
    )
] + [("logistic_regression", "intercept", None, -1.0)]

TOKEN_VECTORS = [
    ("win", [1.0] * 128),
    ("winner", [1.0] * 128),
    ("prize", [3e30] * 120 + [0.0] * 8),
    ("lunch", [0.0] * 128),
    ("café", [1.0, -1.0] * 64),
    ("short", [1.0] * 127),
    ("holed", [1.0] * 127 + [None]),
    ("endless", [1.0] * 127 + [math.inf]),
    ("absent", None),
]

WORD_LISTS = [
    ("names", None, "Anna"),
    ("stopwords", "en", "The"),
    ("stopwords", "fr", "the"),
    ("stopwords", "en", "don't"),
    ("stopwords", "el", "ΟΔΟΣ"),
    ("stopwords", "en", "relat"),
    ("other", None, "win"),
    *(
        ("english", "en", word)
        for word in "Lunch lunch meeting tomorrow at the free prize".split()
    ),
]

EVENTS = 2 * [
    (
        i,
        at_hour(i / 3) if i % 7 else None,
        ("open", None)[i % 2],
        i / 2 if i % 5 else None,
    )
    for i in range(31)
]

TABLES = {
    "events": EVENTS,
    "messages": MESSAGES,
    "holdout_messages": HOLDOUT,
    "message_updates": UPDATES,
    "incoming_messages": INCOMING,
    "sms_lines": SMS_LINES,
    "model_outputs": MODEL_OUTPUTS,
    "saved_features": SAVED_FEATURES,
    "token_vectors": TOKEN_VECTORS,
    "word_lists": WORD_LISTS,
}
