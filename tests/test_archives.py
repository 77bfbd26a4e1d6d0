"""ZIP archives made up for the tests: odd line ends and characters, several members, and damage."""

import os
import tempfile
import zipfile

import pytest

from sparkfold.sources import archives

MEMBERS = {
    "a.txt": "one\r\ntwo\r\r\n\n\tthree\x0b\x85\u2028é😀\n last\r",
    "sub dir/b+c.txt": "x\n" * 45_000,
    "empty.txt": "",
}


@pytest.fixture
def folder():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/in/my exports")
    for name in ("my exports/first+1.zip", "second.zip"):
        with zipfile.ZipFile(f"{folder}/in/{name}", "w", zipfile.ZIP_DEFLATED) as packed:
            packed.mkdir("sub dir")
            for member, text in MEMBERS.items():
                packed.writestr(member, text)
    with open(f"{folder}/in/notes.txt", "w") as other:
        other.write("not an archive")
    return f"{folder}/in"


def lines(text):
    rows = text.split("\n")
    for row in rows[:-1]:
        yield row.removesuffix("\r")
    if rows[-1]:
        yield rows[-1]


def expected(archive, members):
    return [(archive, m, n, line) for m in members for n, line in enumerate(lines(MEMBERS[m]), 1)]


def test_all_members_and_one(spark, folder):
    found = archives.read_archive_lines(spark, folder, root=folder)
    names = ("my exports/first+1.zip", "second.zip")
    assert sorted(map(tuple, found.collect())) == sorted(row for n in names for row in expected(n, MEMBERS))
    found = archives.read_archive_lines(spark, [f"{folder}/second.zip"], "a.txt")
    assert sorted(map(tuple, found.collect())) == expected("second.zip", ["a.txt"])
    assert archives.read_archive_lines(spark, folder, "empty.txt").count() == 0


def test_missing_member_damage_and_encoding(spark, folder):
    with pytest.raises(Exception, match="no member c.txt in archive"):
        archives.read_archive_lines(spark, folder, "c.txt").collect()
    with open(f"{folder}/second.zip", "rb") as file:
        content = bytearray(file.read())
    content[content.index(b"a.txt") + 12] ^= 255  # inside the first member's packed text
    with open(f"{folder}/third.zip", "wb") as file:
        file.write(content)
    with pytest.raises(Exception, match="zlib.error|BadZipFile"):
        archives.read_archive_lines(spark, f"{folder}/third.zip").collect()
    with zipfile.ZipFile(f"{folder}/latin.zip", "w") as packed:
        packed.writestr("a.txt", b"caf\xe9\n")
    with pytest.raises(Exception, match="UTF"):
        archives.read_archive_lines(spark, f"{folder}/latin.zip").collect()
