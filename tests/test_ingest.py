"""Tests for mail, SMS, archive and CSV ingestion. All data is synthetic, some deliberately corrupted."""

from __future__ import annotations

import bz2
import csv
import io
import tarfile
import zipfile
from html.parser import HTMLParser
from pathlib import Path

import pytest
from hamsift.sources.csv_files import read_csv, write_csv
from hamsift.sources.tables import read_table
from tests.helpers import stored, to_sorted_tuples, write_tables
from tests.odd_rows import SMS_LINES


def part(content_type: str, body: bytes, *headers: str) -> bytes:
    return (
        "\n".join([f"Content-Type: {content_type}", *headers, "", ""]).encode() + body
    )


def make_encoded_part(charset: str, encoding: str, body: bytes) -> bytes:
    return part(
        f"text/plain; charset={charset}", body, f"Content-Transfer-Encoding: {encoding}"
    )


def multipart(subtype: str, *parts: bytes) -> bytes:
    delimiter = b"--" + subtype.encode()
    body = (
        b"".join(delimiter + b"\n" + subpart + b"\n" for subpart in parts)
        + delimiter
        + b"--\n"
    )
    return part(f'multipart/{subtype};\n boundary="{subtype}"', body)


PLAIN = part("text/plain", b"one")
HTML = part("TEXT/HTML", b"<p>two &amp;</p>")
IMAGE = part("image/gif", b"GIF")
STRANGE = part("text/plain; charset=no-such", b"x")
ATTACHED = part("message/rfc822", PLAIN)
EITHER = multipart("alternative", PLAIN, HTML)


class PageTextParser(HTMLParser):
    def __init__(self, page: str) -> None:
        super().__init__()
        self.text = ""
        self.feed(page)
        self.close()

    def handle_data(self, data: str) -> None:
        self.text += "" if self.cdata_elem in ("script", "style") else data


MAIL_FILES = [
    (1, "a_spam.tar.bz2", 0, "a", PLAIN),
    (2, "a_spam.tar.bz2", 1, "a/1", PLAIN),
    (3, "a_spam.tar.bz2", 2, "a/cmds", PLAIN),
    (4, "b_ham.tar.bz2", 1, "b/1", STRANGE),
    (5, "b_ham.tar.bz2", 2, "b/2", PLAIN),
    (6, "c_ham.tar.bz2", 1, "c/1", None),
]


@pytest.fixture
def raw_dir(spark, tmp_path) -> str:
    return write_tables(tmp_path / "raw", mail_files=MAIL_FILES, sms_lines=SMS_LINES)


def make_mail_archive(*entries: tuple[str, bytes | None]) -> bytes:
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:bz2") as archive:
        for name, payload in entries:
            member = tarfile.TarInfo(name)
            member.type = tarfile.DIRTYPE if payload is None else tarfile.REGTYPE
            member.size = len(payload or b"")
            archive.addfile(member, io.BytesIO(payload or b""))
    return buffer.getvalue()


def make_sms_archive(**files: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, lines in files.items():
            archive.writestr(name, lines)
    return buffer.getvalue()


MAIL_ARCHIVE = make_mail_archive(
    ("0", PLAIN), ("d", None), ("d/1", HTML), ("d/cmds", PLAIN), ("d/2", STRANGE)
)
SMS_ARCHIVE = make_sms_archive(
    readme=b"ham\tnote\n", texts=b"ham\ta\rb\r\n\nspam\tlast"
)


def test_write_csv_overwrites_previous_export(spark, work):
    schema = "message_id bigint, message string, kind string, is_spam int"
    for row in ((1, "old", "sms", 0), (2, 'a "b", \\', "", None)):
        write_csv(spark.createDataFrame([row], schema).coalesce(1), work)
    (csv_path,) = Path(work.current.path).glob("*.csv")
    assert (
        csv_path.read_text() == 'message_id,message,kind,is_spam\n2,"a ""b"", \\","",\n'
    )


def test_read_csv_reports_malformed_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "message_id,message,kind,is_spam\n1,a,sms,0\nx,b,sms,1\n3,c\n"
    )
    messages_df, malformed_df = read_csv(spark, str(tmp_path))
    assert to_sorted_tuples(messages_df) == [(1, "a", "sms", 0)]
    assert to_sorted_tuples(malformed_df) == [("3,c",), ("x,b,sms,1",)]
