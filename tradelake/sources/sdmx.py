"""SDMX 2.1 XML payloads: structure (code lists) and generic data messages.

Both are decoded by ``from_xml`` in the JVM with declared schemas.  Every
level that may repeat (data sets, series, observations, key values,
attributes, code lists, codes, names) is declared as an array, so one element
and many decode alike.  Namespace prefixes are ignored, so ``generic:Obs`` and
``Obs`` are the same element.  A body that is not well-formed XML surfaces in
the ``_corrupt_record`` field instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.sources.fetchlog import is_empty

XML_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": "_corrupt_record"}

_S = T.StringType()
_KV = T.ArrayType(T.StructType([T.StructField("_id", _S), T.StructField("_value", _S)]))
_VALUES = T.StructType([T.StructField("Value", _KV)])
_OBS = T.StructType([
    T.StructField("ObsDimension", _KV),
    T.StructField("ObsValue", T.StructType([T.StructField("_value", _S)])),
    T.StructField("Attributes", T.ArrayType(_VALUES)),
])
_SERIES = T.StructType([T.StructField("SeriesKey", _VALUES), T.StructField("Obs", T.ArrayType(_OBS))])
GENERIC_DATA = T.StructType([
    T.StructField("DataSet", T.ArrayType(T.StructType([T.StructField("Series", T.ArrayType(_SERIES))]))),
    T.StructField("_corrupt_record", _S),
])

_NAME = T.StructType([T.StructField("_VALUE", _S), T.StructField("_lang", _S)])
_CODE = T.StructType([T.StructField("_id", _S), T.StructField("Name", T.ArrayType(_NAME))])
STRUCTURE = T.StructType([
    T.StructField("Structures", T.StructType([
        T.StructField("Codelists", T.StructType([
            T.StructField("Codelist", T.ArrayType(T.StructType([T.StructField("Code", T.ArrayType(_CODE))]))),
        ])),
    ])),
    T.StructField("_corrupt_record", _S),
])

# What may stand around a message's elements: comments and processing
# instructions, the XML declaration too.  Literal text is kept as an "x".
NO_ELEMENT, LITERAL = r"(?s)<!--.*?-->|<\?.*?\?>", r"(?s)<!\[CDATA\[.*?\]\]>"
# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Fields of an observation that the landing tables keep.
OBSERVATION_FIELDS = ("FREQ", "REPORTER", "PARTNER", "PRODUCTCODE", "INDICATOR", "DATATYPE",
                      "TIME_PERIOD", "DATASOURCE", "NOMENCODE")


def has_root(body: Column, root: str) -> Column:
    """True when element ``root``, with any prefix, is the message's first element, closes once and ends the message."""
    elements = F.regexp_replace(F.regexp_replace(body, LITERAL, "x"), NO_ELEMENT, "")
    close, empty = rf"</([\w.\-]+:)?{root}\s*>", rf"<([\w.\-]+:)?{root}(\s[^<>]*)?/>"
    once = F.regexp_count(elements, F.lit(close)) + F.regexp_count(elements, F.lit(empty)) == 1
    first = elements.rlike(rf"^\ufeff?\s*(<!DOCTYPE[^>]*>\s*)?<([\w.\-]+:)?{root}[\s>/]")
    return first & once & (elements.rlike(close + r"\s*$") | elements.rlike(empty + r"\s*$"))


def _nonnull(arr: Column) -> Column:
    return F.filter(arr, lambda x: x.isNotNull())


def _lookup(kv: Column, name: str) -> Column:
    return F.get(F.filter(kv, lambda x: x["_id"] == F.lit(name)), 0)["_value"]


def parse_data(body: Column) -> Column:
    """The generic data message as a struct (``DataSet`` and ``_corrupt_record``)."""
    return F.from_xml(body, GENERIC_DATA, XML_OPTIONS)


def observations_of(msg: Column) -> Column:
    """Every observation of a parsed message, in document order across series.

    Each is a struct of its series-key values, dimensions, attributes, whether
    it has an attributes element, and its value text.
    """
    series = F.flatten(_nonnull(F.transform(F.coalesce(msg["DataSet"], F.array()),
                                            lambda d: F.coalesce(d["Series"], F.array()))))
    return F.flatten(F.transform(series, lambda s: F.transform(F.coalesce(s["Obs"], F.array()), lambda o: F.struct(
        F.coalesce(s["SeriesKey"]["Value"], F.array()).alias("keys"),
        F.coalesce(o["ObsDimension"], F.array()).alias("dims"),
        F.flatten(_nonnull(F.transform(F.coalesce(o["Attributes"], F.array()), lambda a: a["Value"]))).alias("attrs"),
        o["Attributes"].isNotNull().alias("has_attributes"),
        o["ObsValue"]["_value"].alias("value"),
    ))))


def state_of(body: Column, msg: Column, obs: Column) -> Column:
    """NULL for an accepted data body, else its first failure among
    empty_body, malformed, missing_attributes and non_numeric_value."""
    return (
        F.when(is_empty(body), F.lit("empty_body"))
        .when(msg["_corrupt_record"].isNotNull() | ~has_root(body, "GenericData"), F.lit("malformed"))
        .when(~F.forall(obs, lambda o: o["has_attributes"]), F.lit("missing_attributes"))
        .when(~F.forall(obs, lambda o: F.coalesce(o["value"].rlike(DECIMAL), F.lit(False))),
              F.lit("non_numeric_value"))
    )


def with_data_state(fetches: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``_state`` and ``_obs``, parsing each body once."""
    parsed = fetches.select(*keep, "body", parse_data(F.col("body")).alias("_msg"))
    with_obs = parsed.select(*keep, "body", "_msg", observations_of(F.col("_msg")).alias("_obs"))
    return with_obs.select(*keep, state_of(F.col("body"), F.col("_msg"), F.col("_obs")).alias("_state"), "_obs")


def explode_observations(decoded: DataFrame, keep: Sequence[str] = ("request_id",),
                         fields: Sequence[str] = OBSERVATION_FIELDS) -> DataFrame:
    """One row per observation of the accepted bodies of :func:`with_data_state`.

    ``obs_index`` counts from 1 in document order across series.  Fields merge
    series-key values, observation dimensions and attributes by id; on a clash
    attributes beat dimensions, which beat series keys.  ``OBS_VALUE`` is the
    value as a double.
    """
    exploded = decoded.where(F.col("_state").isNull()).select(*keep, F.posexplode("_obs").alias("_pos", "o"))
    o = F.col("o")
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("obs_index"),
        *[F.coalesce(_lookup(o["attrs"], f), _lookup(o["dims"], f), _lookup(o["keys"], f)).alias(f) for f in fields],
        F.trim(o["value"]).cast("double").alias("OBS_VALUE"),
    )


def decode_observations(fetches: DataFrame, keep: Sequence[str] = ("request_id",),
                        fields: Sequence[str] = OBSERVATION_FIELDS) -> DataFrame:
    """One row per observation of every accepted generic data body."""
    return explode_observations(with_data_state(fetches, keep), keep, fields)


def parse_structure(body: Column) -> Column:
    return F.from_xml(body, STRUCTURE, XML_OPTIONS)


def codes_of(msg: Column) -> Column:
    """Every Code of a parsed structure message in document order."""
    lists = F.coalesce(msg["Structures"]["Codelists"]["Codelist"], F.array())
    return F.flatten(_nonnull(F.transform(lists, lambda cl: F.coalesce(cl["Code"], F.array()))))


def with_structure_state(fetches: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` plus ``_ok`` (a non-empty, well-formed body) and ``_codes``."""
    parsed = fetches.select(*keep, "body", parse_structure(F.col("body")).alias("_msg"))
    return parsed.select(
        *keep,
        (~is_empty(F.col("body")) & F.col("_msg")["_corrupt_record"].isNull() & has_root(F.col("body"), "Structure")).alias("_ok"),
        codes_of(F.col("_msg")).alias("_codes"),
    )


def explode_codes(decoded: DataFrame, keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """One row per Code of the well-formed bodies of :func:`with_structure_state`:
    ``position`` (from 1), ``id``, ``name`` (text unchanged) and ``language``."""
    exploded = decoded.where(F.col("_ok")).select(*keep, F.posexplode("_codes").alias("_pos", "c"))
    name = F.get(F.col("c")["Name"], 0)
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("c")["_id"].alias("id"),
        name["_VALUE"].alias("name"),
        name["_lang"].alias("language"),
    )


def decode_codes(fetches: DataFrame, keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """One row per Code of every well-formed structure body."""
    return explode_codes(with_structure_state(fetches, keep), keep)
