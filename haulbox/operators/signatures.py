"""Signatures of the sending desks.

A desk's signature directory holds ``Name.htm`` files and, for each, a
``Name_files/`` folder of images.  The signature is the smallest ``.htm``
file name; its image is the smallest ``.png``, ``.jpg`` or ``.jpeg`` in that
folder.  With an image, every ``src`` value is pointed at the inline
attachment ``cid:signature_image``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE_CID = "signature_image"
# A double-quoted src attribute; group 1 keeps the name, the equals sign and
# any white space around it, so only the value changes.
_SRC_ATTRIBUTE = r'((?<![\w-])src\s*=\s*")[^"]*"'


def signature_join(sending_mailboxes: DataFrame, signature_files: DataFrame) -> DataFrame:
    """Signature file, HTML and image of each sending mailbox (NULL when none)."""
    files = signature_files.select("mailbox", "file_path", "content")
    sigs = (
        files.where(~F.col("file_path").contains("/") & F.col("file_path").endswith(".htm"))
        .groupBy("mailbox")
        .agg(
            F.min("file_path").alias("signature_file"),
            F.min_by("content", "file_path").alias("signature_html"),
        )
        .withColumn("signature_name", F.expr("substring(signature_file, 1, length(signature_file) - 4)"))
    )
    images = (
        files.where(F.col("file_path").rlike(r"^[^/]*_files/[^/]*\.(png|jpg|jpeg)$"))
        .select(
            "mailbox",
            F.regexp_extract("file_path", r"^([^/]*)_files/", 1).alias("signature_name"),
            "file_path",
        )
        .groupBy("mailbox", "signature_name")
        .agg(F.min("file_path").alias("image_path"))
    )
    with_image = sigs.join(images, ["mailbox", "signature_name"], "left")
    return sending_mailboxes.join(with_image, "mailbox", "left").select(
        "mailbox", "signature_file", "signature_html", "image_path"
    )


def signature_inline_image(signatures: DataFrame) -> DataFrame:
    """Signature HTML with image references pointed at the inline attachment."""
    has_image = F.col("image_path").isNotNull()
    html = F.coalesce(F.col("signature_html"), F.lit(""))
    return signatures.select(
        "mailbox",
        F.when(has_image, F.regexp_replace(html, _SRC_ATTRIBUTE, f'$1cid:{INLINE_CID}"'))
        .otherwise(html)
        .alias("html"),
        F.when(has_image, F.col("image_path")).alias("attachment_path"),
        F.when(has_image, F.lit(INLINE_CID)).alias("attachment_cid"),
    )
