"""Features from a formula such as ``label ~ a + b``.

Numbers pass through. Categories are ordered by frequency and get one 0/1 slot each, except the
last. That is the encoding of ``pyspark.ml``'s ``RFormula``, which however cannot learn from counted
rows, and on meeting an unknown category either fails, drops the row or changes the slots.

The dictionary of categories is a table that is joined to the rows, so it may have any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import all_true, is_finite
from tallymill.operators.joins import join_lookups, materialise_lookup
from tallymill.operators.running import with_running_totals
from tallymill.workspace import materialise


@dataclass(frozen=True)
class Formula:
    """A 0/1 ``label`` and the ``terms`` that explain it, of which some are ``categorical``."""

    label: str
    terms: Sequence[str]
    categorical: Sequence[str] = ()

    @classmethod
    def of(cls, text: str, categorical: Iterable[str] = ()) -> Formula:
        """Read ``label ~ term + term``, where each part is a plain column name."""
        label, _, right_side = (side.strip() for side in text.partition("~"))
        terms = [term.strip() for term in right_side.split("+")]
        names = [label, *terms]
        if not all(name.isidentifier() for name in names) or len(set(names)) < len(
            names
        ):
            raise ValueError(
                f"expected 'label ~ term + term' with distinct names, got {text!r}"
            )
        wanted = set(categorical)
        if not wanted.issubset(terms):
            raise ValueError(f"not in the formula: {sorted(wanted.difference(terms))}")
        return cls(label, terms, [term for term in terms if term in wanted])

    def value(self, term: str) -> Column:
        """A term as the model sees it: text for a category, otherwise a double."""
        return F.col(term).cast("string" if term in self.categorical else "double")

    def is_present(self, term: str) -> Column:
        """Whether a category is not empty or a number is finite. Never null."""
        value = self.value(term)
        is_usable = value != "" if term in self.categorical else is_finite(value)
        return F.coalesce(is_usable, F.lit(False))

    def training_rows(self, rows: DataFrame) -> DataFrame:
        """The rows with a label of 0 or 1 and all terms present."""
        return rows.filter(
            F.col(self.label).isin(0, 1) & all_true(map(self.is_present, self.terms))
        )

    def categories(self) -> Column:
        """Generate one ``feature`` and ``category`` per categorical term of a row."""
        entries = [
            part
            for term in self.categorical
            for part in (F.lit(term), self.value(term))
        ]
        mapping = F.create_map(*entries).cast("map<string,string>")
        return F.explode(mapping).alias("feature", "category")


def count_categories(
    rows: DataFrame,
    formula: Formula,
    group_by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """The ``n_rows`` of each ``feature`` and ``category``.

    ``copies`` names a column that says how many rows each row stands for.
    """
    weight = F.lit(1) if copies is None else F.col(copies)
    return (
        rows.select(*group_by, formula.categories(), weight.alias("n_rows"))
        .groupBy(*group_by, "feature", "category")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def category_index(
    rows: DataFrame, formula: Formula, copies: str | None = None
) -> DataFrame:
    """Number each feature's categories from 0 in slot order, however many there are."""
    counts = count_categories(rows, formula, copies=copies).withColumn(
        "categories", F.lit(1)
    )
    numbered = with_running_totals(counts, ["categories"], slot_order(), ["feature"])
    return numbered.select(
        "feature",
        "category",
        "n_rows",
        (F.col("running_categories") - 1).cast("int").alias("category_index"),
        (F.col("running_categories") < F.col("total_categories")).alias("has_slot"),
    )


def slot_order() -> Column:
    """The commonest category first, and equally common ones in the order of their text."""
    return F.struct((-F.col("n_rows")).alias("rarity"), "category")


def join_category_lookup(
    rows: DataFrame, formula: Formula, dictionary: DataFrame, column: str
) -> DataFrame:
    """For each categorical term, add the dictionary's ``column`` as ``_<column>_<term>``.

    It is null where the dictionary (``feature``, ``category``, ...) lacks the row's category.
    """
    keys = {f"_category_{term}": term for term in formula.categorical}
    entries = {
        key: dictionary.filter(F.col("feature") == term).select(
            F.col("category").alias(key), F.col(column).alias(f"_{column}_{term}")
        )
        for key, term in keys.items()
    }
    keyed = rows.withColumns({key: formula.value(term) for key, term in keys.items()})
    return join_lookups(keyed, entries, "left").drop(*keys)


def find_scoring_errors(
    train: DataFrame, rows: DataFrame, formula: Formula, key: str
) -> DataFrame:
    """Per row and ``feature`` that prevents scoring: ``missing``, or ``unseen`` in ``train``."""
    findings = []
    for term in formula.terms:
        is_unseen = (
            F.isnull(f"_n_rows_{term}") if term in formula.categorical else F.lit(False)
        )
        is_present = formula.is_present(term)
        findings.append(
            F.struct(
                F.lit(term).alias("feature"),
                F.when(~is_present, "missing")
                .when(is_unseen, "unseen")
                .alias("problem"),
                F.when(is_present, formula.value(term).cast("string")).alias(
                    "found_value"
                ),
            )
        )
    counts = materialise_lookup(count_categories(train, formula))
    return (
        join_category_lookup(
            rows.select(key, *formula.terms), formula, counts, "n_rows"
        )
        .select(key, F.inline(F.array(*findings)))
        .filter(F.isnotnull("problem"))
    )


@dataclass(frozen=True)
class Encoding:
    """A formula, the stored ``category_index`` of its training rows, and each term's ``sizes``:
    the number of its categories, or 1 for a number.

    Sparse vectors have a *place* for each number and for each category, the last ones included.
    """

    formula: Formula
    dictionary: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def learn(
        cls, train: DataFrame, formula: Formula, copies: str | None = None
    ) -> Encoding:
        dictionary = materialise(category_index(train, formula, copies), "categories")
        found = dict(dictionary.groupBy("feature").count().collect())
        without_rows = {
            term: 0 if term in formula.categorical else 1 for term in formula.terms
        }
        return cls(formula, dictionary, without_rows | found)

    @property
    def n_places(self) -> int:
        return sum(self.sizes.values())

    def first_place(self, term: str) -> int:
        earlier = self.formula.terms[: self.formula.terms.index(term)]
        return sum(self.sizes[each] for each in earlier)

    def placed_categories(self) -> DataFrame:
        """``feature``, ``category`` and ``place``."""
        terms = list(self.formula.terms)
        firsts = F.map_from_arrays(
            F.lit(terms), F.lit(list(map(self.first_place, terms)))
        )
        place = firsts[F.col("feature")] + F.col("category_index")
        return self.dictionary.select("feature", "category", place.alias("place"))

    def with_features(self, rows: DataFrame) -> DataFrame:
        """Add ``features``, all slots as ``array<double>``. An unknown category sets no slot."""
        slots = [
            (
                _one_hot(F.col(f"_category_index_{term}"), max(self.sizes[term] - 1, 0))
                if term in self.formula.categorical
                else F.array(self.formula.value(term))
            )
            for term in self.formula.terms
        ]
        indexed = join_category_lookup(
            rows, self.formula, self.dictionary, "category_index"
        )
        return indexed.select(*rows.columns, F.concat(*slots).alias("features"))

    def with_sparse_features(self, rows: DataFrame) -> DataFrame:
        """Add ``places`` and ``values``, one of each per term, to training rows."""
        places, values = [], []
        for term in self.formula.terms:
            is_category = term in self.formula.categorical
            index = F.col(f"_category_index_{term}") if is_category else F.lit(0)
            places.append(index + self.first_place(term))
            values.append(F.lit(1.0) if is_category else self.formula.value(term))
        return join_category_lookup(
            rows, self.formula, self.dictionary, "category_index"
        ).select(
            *rows.columns,
            F.array(*places).alias("places"),
            F.array(*values).alias("values"),
        )


def _one_hot(index: Column, n_slots: int) -> Column:
    """One slot per category, in an expression whose size does not depend on their number."""
    others, zeros = (F.array_repeat(F.lit(0.0), n_slots - n) for n in (1, 0))
    return F.when(index < n_slots, F.array_insert(others, index + 1, 1.0)).otherwise(
        zeros
    )
