"""The instruction sent to a chat model to turn a buyer's words into search criteria."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM_MESSAGE = (
    "You are a property advisor for home buyers. From each message you extract the search "
    "criteria the buyer states, so that matching listings can be looked up in a listings table."
)

_BEFORE = (
    "Read the buyer's message below and give the search criteria it states. "
    "Answer in JSON format only.\n\nMessage:\n"
)
_AFTER = (
    "\n\nAnswer with one JSON object of exactly this shape:\n"
    '{"budget": <integer or null>,\n'
    '"state": <two-letter state code or null>,\n'
    '"city": <string or null>,\n'
    '"beds": <integer or null>,\n'
    '"baths": <float or null>,\n'
    '"sqft": <integer or null>}'
)


def extraction_prompt(utterance: Column) -> Column:
    """The utterance verbatim between the instruction and the six-key JSON template."""
    return F.concat(F.lit(_BEFORE), utterance, F.lit(_AFTER))
