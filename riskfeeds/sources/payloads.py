"""Landed responses: selecting one feed's usable rows and setting aside rejected ones.

A response is rejected when no answer arrived (status NULL), when the provider
answered with an error status, or when a 200 answer is missing its body or does not
parse: as XML for the alert feed, as JSON for every other feed. A body that parses
but lacks the expected fields is good and simply decodes to no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds import schemas

XML_FEEDS = ("gdacs",)

NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"


def xml_parse(body: Column) -> Column:
    """Alert feed body parsed as RSS, with a corrupt-record field for bodies that are not XML."""
    return F.from_xml(
        body,
        schemas.gdacs_body(),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT_RECORD},
    )


_END = "~end~"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PROLOG = r"^\s*(<\?xml[^>]*\?>)?(\s|<!--[\s\S]*?-->)*(<!DOCTYPE[^>\[]*(\[[^\]]*\])?\s*>)?(\s|<!--[\s\S]*?-->)*"
_EPILOG = r"(\s|<!--((?!-->)[\s\S])*-->)*$"


def json_parses(body: Column) -> Column:
    """The body is one complete JSON value with nothing after it.

    The body is placed before a marker in an array, and the array must hold those two
    elements: a malformed body fails the parse, and one that closes early or holds several
    values leaves the marker out of second place. Repeated object keys are accepted.
    """
    both = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')), "array<string>", _STRICT_JSON)
    return F.coalesce((F.size(both) == 2) & (F.get(both, 1) == _END), F.lit(False))


def one_xml_element(body: Column) -> Column:
    """The body is one element, after an optional declaration, document type and comments, with nothing
    left open and nothing after it. Spark's parser stops at the end of the first element.

    What is left is wrapped in an outer element and must parse, begin with the root's opening
    tag and end with its closing tag; an RSS root must also be the only one.
    """
    root = F.regexp_replace(F.regexp_replace(body, _PROLOG, ""), _EPILOG, "")
    name = F.regexp_extract(root, r"^<([^\s/>!?]+)", 1)
    schema = f"rss array<string>, {schemas.CORRUPT_RECORD} string"
    wrapped = F.from_xml(
        F.concat(F.lit("<all>"), root, F.lit("</all>")), schema,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT_RECORD},
    )
    closed = F.regexp_replace(root, r"\s+>$", ">").endswith(F.concat(F.lit("</"), name, F.lit(">"))) | root.rlike(r"^<[^<>]*/>$")
    single = (name != "rss") | (F.size(wrapped["rss"]) == 1)
    whole = (name != "") & closed & wrapped[schemas.CORRUPT_RECORD].isNull() & single
    return F.coalesce(whole, F.lit(False))


def xml_parses(body: Column) -> Column:
    return one_xml_element(body) & xml_parse(body)[schemas.CORRUPT_RECORD].isNull()


def body_parses(feed: Column, body: Column) -> Column:
    return F.when(feed.isin(*XML_FEEDS), xml_parses(body)).otherwise(json_parses(body))


def reject_reason(feed: Column, status: Column, body: Column) -> Column:
    """Why a landed response cannot be decoded, or NULL when it is good."""
    return (
        F.when(status.isNull(), F.lit(NO_RESPONSE))
        .when(status != 200, F.lit(HTTP_ERROR))
        .when(body.isNull() | ~body_parses(feed, body), F.lit(MALFORMED))
    )


def with_reason(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn(
        "reason", reject_reason(F.col("feed"), F.col("status"), F.col("body"))
    )


def split_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, rejected): good rows keep the landing columns; rejected rows add ``reason``.
    Together they are exactly the input, copies included."""
    tagged = with_reason(payloads)
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejected = tagged.filter(F.col("reason").isNotNull())
    return good, rejected


def answered(payloads: DataFrame, feed: str) -> DataFrame:
    """Rows of one feed that answered 200 with a body. Parsing happens in the decoder,
    which also drops bodies that do not parse."""
    return payloads.filter(
        (F.col("feed") == feed) & (F.col("status") == 200) & F.col("body").isNotNull()
    )


def good_json(payloads: DataFrame, feed: str) -> DataFrame:
    """Rows of one JSON feed that answered 200 with a body that parses."""
    return answered(payloads, feed).filter(json_parses(F.col("body")))
