"""URL builders for the ride, real-estate and video services."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, replace, url_encode

from hearthmap.functions.text import non_empty, default_if_empty

# Spark's url_encode uses HTML form encoding. These replacements convert it to URI component encoding.
FORM_TO_URI_REPLACEMENTS = {
    "+": "%20",
    "%21": "!",
    "%27": "'",
    "%28": "(",
    "%29": ")",
    "%7E": "~",
}


def uri_component(text: Column | str) -> Column:
    """Percent-encode text as UTF-8, leaving ASCII letters, digits and ``-_.!~*'()`` unescaped."""
    encoded = url_encode(text)
    for form_encoded, uri_encoded in FORM_TO_URI_REPLACEMENTS.items():
        encoded = replace(encoded, lit(form_encoded), lit(uri_encoded))
    return encoded


@dataclass(frozen=True)
class LinkBuilder:
    """Builds URLs from templates that use ``{}`` as the placeholder."""

    ride_template: str = "https://ride.example/?destination={}"
    area_template: str = "https://homes.example/zipcode/{}"
    embed_template: str = (
        "https://video.example/embed/{}?autoplay=1&rel=0&modestbranding=1"
    )

    def ride(self, street: Column | str, city: Column | str) -> Column:
        """Build the ride URL for an address, treating a null street or city as empty."""
        destination = concat_ws(
            " ", default_if_empty(street, ""), default_if_empty(city, "")
        )
        return _fill_template(self.ride_template, uri_component(destination))

    def area(self, stored_link: Column | str, zip_code: Column | str) -> Column:
        """Return the stored link, falling back to the ZIP code's listings page; null if both are missing."""
        return coalesce(
            non_empty(stored_link), _fill_template(self.area_template, zip_code)
        )

    def embed(self, video_id: Column | str) -> Column:
        """Build the embedded player URL for a video; null if the id is null."""
        return _fill_template(self.embed_template, video_id)


def _fill_template(template: str, value: Column | str) -> Column:
    prefix, suffix = template.split("{}")
    return concat(lit(prefix), value, lit(suffix))


DEFAULT_LINK_BUILDER = LinkBuilder()
