"""How the advisor prints listings and answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed texts of the advisor's answers.
FOUND_HEADER = "Based on your preferences, here are some recommended properties:"
ADDRESS_INVITATION = "Type an address to learn more:"
NO_MATCH_APOLOGY = (
    "Sorry, no properties match your preferences at the moment. Please try adjusting your criteria."
)
UNKNOWN_ADDRESS = "Sorry, I don't have information on that address. Please check the address and try again."


def _none() -> Column:
    return F.lit("None")


def show_text(value: Column) -> Column:
    """Text inserted unchanged; a missing value prints as None."""
    return F.coalesce(value, _none())


def show_integer(value: Column) -> Column:
    return F.coalesce(value.cast("bigint").cast("string"), _none())


def show_float(value: Column) -> Column:
    """Shortest decimal that reads back to the value, '.0' for whole numbers (2.0, 0.75).

    Spark's double-to-text is that shortest form between 1e-3 and 1e7 and switches to E
    notation outside; there the same digits are written out in plain decimal instead.
    """
    size = F.abs(value)
    plain = value.cast("string").try_cast("decimal(38,18)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(plain, r"(\.\d*?)0+$", "$1"), r"\.$", ".0")
    text = (
        F.when(F.isnan(value), F.lit("nan"))
        .when(value == float("inf"), F.lit("inf"))
        .when(value == float("-inf"), F.lit("-inf"))
        .when((size >= 1e-3) & (size < 1e7) | (value == 0), value.cast("string"))
        .otherwise(F.coalesce(plain, value.cast("string")))
    )
    return F.coalesce(text, _none())


def listing_line(address: Column, city: Column, state: Column, price: Column, beds: Column,
                 baths: Column, sqft: Column) -> Column:
    """'Address: A, City: C, State: S, Price: P, Beds: B, Baths: T, Sqft: Q'."""
    return F.concat(
        F.lit("Address: "), show_text(address),
        F.lit(", City: "), show_text(city),
        F.lit(", State: "), show_text(state),
        F.lit(", Price: "), show_integer(price),
        F.lit(", Beds: "), show_integer(beds),
        F.lit(", Baths: "), show_float(baths),
        F.lit(", Sqft: "), show_integer(sqft),
    )


def listing_details(address: Column, city: Column, state: Column, price: Column, beds: Column,
                    baths: Column, sqft: Column, description: Column) -> Column:
    """The detail text shown when a user picks an address; no trailing newline."""
    return F.concat(
        F.lit("Here are the details for the home at "), show_text(address), F.lit(":"),
        F.lit("\nCity: "), show_text(city),
        F.lit("\nState: "), show_text(state),
        F.lit("\nPrice: "), show_integer(price),
        F.lit("\nBeds: "), show_integer(beds),
        F.lit("\nBaths: "), show_float(baths),
        F.lit("\nSqft: "), show_integer(sqft),
        F.lit("\nDescription: "), show_text(description),
    )


def search_response(lines: Column, text: Column, invite: bool = True) -> Column:
    """Answer to a search: the shortlist text under a header, or the apology when empty."""
    found = F.concat(F.lit(FOUND_HEADER + "\n"), text)
    if invite:
        found = F.concat(found, F.lit("\n\n" + ADDRESS_INVITATION))
    return F.when(F.coalesce(lines, F.lit(0)) > 0, found).otherwise(F.lit(NO_MATCH_APOLOGY))
