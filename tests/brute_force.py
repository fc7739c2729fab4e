"""Brute-force reference implementations that share no code with the library."""

import math
import re
import statistics
from collections import Counter

import numpy as np

NULL_MARKERS = {
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
}
TABLE_FILES = ("train.csv", "test.csv", "sample_submission.csv")


def drop_missing(values):
    return [value for value in values if value is not None and value == value]


def finite_or_none(value):
    return float(value) if value is not None and math.isfinite(value) else None


def normalize_token(value):
    return None if value is None else str(value).strip().lower()


def to_number(text):
    is_decimal = text is not None and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
    )
    return finite_or_none(float(text)) if is_decimal else None


def labelled_bookings(rows):
    return [
        row | {"label": int(normalize_token(row["cancelled"]) == "true")}
        for row in rows
        if normalize_token(row["cancelled"]) in ("true", "false")
    ]


def labelled_listings(rows):
    amounts = [to_number(row["rent"]) for row in rows]
    median = statistics.median(drop_missing(amounts))
    return [
        row | {"label": median if amount is None else amount}
        for row, amount in zip(rows, amounts)
    ]


def is_id_name(name):
    return (
        name.strip().lower().endswith("id")
        or "recordid" in name.lower()
        or "rowid" in name.lower()
    )


def is_id(name, values):
    values = drop_missing(values)
    nearly_unique = bool(values) and 10 * len(set(values)) >= 9 * len(values)
    too_short = (
        nearly_unique
        and isinstance(values[0], str)
        and statistics.fmean(map(len, values)) < 6
    )
    return is_id_name(name) or (nearly_unique and not too_short)


def one_hot_design(train_rows, rows, features):
    """Build a design matrix for ``rows`` (intercept, standardised and one-hot columns), fitted on ``train_rows``."""
    return np.array(
        list(one_hot_terms(train_rows, rows, features).values()), dtype=float
    ).T


def one_hot_terms(train_rows, rows, features):
    """Return the columns of ``one_hot_design``, keyed by (term type, column name, category)."""
    columns = {("intercept", "", ""): [1.0] * len(rows)}
    for name in features.numbers:
        finite_values = drop_missing(finite_or_none(row[name]) for row in train_rows)
        if finite_values:
            median = statistics.median(finite_values)
            imputed = finite_values + [median] * (len(train_rows) - len(finite_values))
            mean, stddev = np.mean(imputed), (
                np.std(imputed) if len(set(imputed)) > 1 else 1
            )
            values = [
                median if finite_or_none(row[name]) is None else row[name]
                for row in rows
            ]
            columns["number", name, ""] = [(value - mean) / stddev for value in values]
    for name in features.categories:
        counts = Counter(drop_missing(row[name] for row in train_rows))
        if counts:
            mode = min(counts, key=lambda value: (-counts[value], value))
            counts[mode] += len(train_rows) - counts.total()
            values = [mode if row[name] is None else row[name] for row in rows]
            for category in sorted(value for value in counts if counts[value] >= 3):
                columns["category", name, category] = [
                    value == category for value in values
                ]
            if min(counts.values()) < 3:
                columns["rare", name, ""] = [0 < counts[value] < 3 for value in values]
    return columns


def ordinal_design(train_rows, rows, features):
    """Build an imputed, ordinal-encoded design matrix. Categories not in ``train_rows`` are encoded as -1."""
    columns = []
    for name in features.numbers:
        median = statistics.median(
            drop_missing(finite_or_none(row[name]) for row in train_rows)
        )
        columns.append(
            [median if finite_or_none(row[name]) is None else row[name] for row in rows]
        )
    for name in features.categories:
        counts = Counter(drop_missing(row[name] for row in train_rows))
        ordinals = {value: index for index, value in enumerate(sorted(counts))}
        ordinals[None] = ordinals[
            min(counts, key=lambda value: (-counts[value], value))
        ]
        columns.append([ordinals.get(row[name], -1) for row in rows])
    return np.array(columns, dtype=float).T


def ridge(x_train, targets, x_test):
    penalty = np.eye(x_train.shape[1])[1:]
    weights, *_ = np.linalg.lstsq(
        np.vstack([x_train, penalty]), np.concatenate([targets, np.zeros(len(penalty))])
    )
    return x_test @ weights


def logistic(x_train, labels, x_test, c=1.0, row_weights=1.0):
    """Fit logistic regression to convergence with Newton's method and return the probability of label 1."""
    penalty = np.diag([0.0] + [1.0] * (x_train.shape[1] - 1))
    weights = np.zeros(x_train.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x_train @ weights))
        gradient = c * x_train.T @ (row_weights * (p - labels)) + penalty @ weights
        weights -= np.linalg.solve(
            c * (x_train.T * row_weights * p * (1 - p)) @ x_train + penalty, gradient
        )
    return 1 / (1 + np.exp(-x_test @ weights))


def multinomial(x_train, labels, x_test):
    """Fit multinomial logistic regression to convergence with Newton's method and return class probabilities."""

    def softmax(logits):
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    classes = range(max(labels) + 1)
    penalty = np.diag(([0.0] + [1.0] * (x_train.shape[1] - 1)) * len(classes))
    weights = np.zeros((len(classes), x_train.shape[1]))
    for _ in range(20):
        p = softmax(x_train @ weights.T)
        gradient = (
            (p - np.eye(len(classes))[labels]).T @ x_train
        ).ravel() + penalty @ weights.ravel()
        hessian = np.block(
            [
                [
                    (x_train.T * p[:, a] * ((a == b) - p[:, b])) @ x_train
                    for b in classes
                ]
                for a in classes
            ]
        )
        # Softmax is invariant to shifting all intercepts equally, so damp the Hessian to make it invertible.
        weights -= np.linalg.solve(
            hessian + penalty + 1e-6 * np.eye(len(penalty)), gradient
        ).reshape(weights.shape)
    return softmax(x_test @ weights.T)


def parse_csv(content):
    """Parse CSV bytes character by character. Return (header, records), or None if the file is unreadable."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    text += "\n"
    rows = []
    fields = [""]
    state = "start"
    is_blank = True
    for char, next_char in zip(text, text[1:] + " "):
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == "\n":
            rows += [] if is_blank else [fields]
            fields, state, is_blank = [""], "start", True
        elif (char, next_char) != ("\r", "\n"):
            is_blank = False
            if char == ",":
                fields, state = [*fields, ""], "start"
            elif char == '"' and state != "plain":
                state, fields[-1] = "quoted", fields[-1] + '"' * (state == "closed")
            else:
                state, fields[-1] = "plain", fields[-1] + char
    if state == "quoted" or not rows or max(map(len, rows)) > len(rows[0]):
        return None
    header, *records = rows
    padded = [record + [""] * (len(header) - len(record)) for record in records]
    return header, [
        [None if cell in NULL_MARKERS else cell for cell in record] for record in padded
    ]


def infer_and_cast_column(cells):
    """Infer a CSV column's type and return the type name and the cast values."""
    values = drop_missing(cells)
    if values and all(
        re.fullmatch("[+-]?[0-9]+", v.strip()) and -(2**63) <= int(v) < 2**63
        for v in values
    ):
        dtype, cast = "bigint", int
    elif cells and all(to_number(value) is not None for value in values):
        dtype, cast = "double", to_number
    elif values and all(value.lower() in ("true", "false") for value in values):
        dtype, cast = "boolean", lambda value: value.lower() == "true"
    else:
        dtype, cast = "string", str
    return dtype, [None if cell is None else cast(cell) for cell in cells]


class Bundle:
    """Expected results for a bundle, derived from a mapping of file paths to contents."""

    def __init__(self, files):
        csv_paths = sorted(
            (path for path in files if path.endswith(".csv")),
            key=lambda path: path.split("/"),
        )
        roots = [
            root
            for root in ("home/data", "data")
            if any(path.startswith(root + "/") for path in csv_paths)
        ]
        self.root = roots[0] if roots else "."
        data_paths = [
            path for path in csv_paths if not roots or path.startswith(self.root + "/")
        ]
        self.paths = [
            next((path for path in data_paths if path.split("/")[-1] == name), None)
            for name in TABLE_FILES
        ]
        parsed = [path and parse_csv(files[path]) for path in self.paths]
        self.status = (
            "missing_files"
            if None in self.paths
            else "unreadable" if None in parsed else "ok"
        )
        self.lengths = [
            len(table[1]) if self.status == "ok" else None for table in parsed
        ]
        self.is_usable = self.status == "ok" and len(parsed[2][0]) >= 2
        if self.is_usable:
            self.train, self.test, self.template = (
                {
                    name: [record[index] for record in records]
                    for index, name in enumerate(header)
                }
                for header, records in parsed
            )

    @property
    def flag_words(self):
        tokens = set(
            drop_missing(map(normalize_token, list(self.template.values())[1]))
        )
        return (
            ("False", "True")
            if tokens <= {"true", "false"}
            else ("0", "1") if tokens <= {"0", "1"} else None
        )

    @property
    def roles(self):
        template_cols = list(self.template)
        id_column = next(
            (name for name in template_cols if name in self.test), template_cols[0]
        )
        candidates = [name for name in self.train if name not in self.test]
        if not candidates:
            return id_column, template_cols[1], None, None

        def target_penalty(name):
            cells = self.train[name]
            return len(set(drop_missing(cells))) / max(1, len(cells)) + is_id(
                name, infer_and_cast_column(cells)[1]
            )

        non_id_cols = [name for name in candidates if not is_id_name(name)]
        target = (
            template_cols[1]
            if template_cols[1] in candidates
            else min(non_id_cols or candidates, key=target_penalty)
        )
        is_low_cardinality = len(set(drop_missing(self.train[target]))) <= 20
        task = (
            "binary"
            if self.flag_words
            else "classification" if is_low_cardinality else "regression"
        )
        return id_column, template_cols[1], target, task

    def fallback(self, id_column=None):
        records = [list(record) for record in zip(*self.template.values())]
        for record, test_id in zip(
            records, self.test.get(id_column or next(iter(self.template)), [])
        ):
            record[0] = test_id
        if labels := self.flag_words:
            for record in records:
                record[1] = labels[normalize_token(record[1]) in ("true", "1")]
        return records
