import os
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier
from unittest.mock import patch

import pytest

from innledger.sources.files import Folder

NUM_WRITERS = 8


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    folder = Folder(spark, f"{tmp_path}/odd name 100%")
    barrier = Barrier(NUM_WRITERS)

    def try_create(name, content):
        barrier.wait(timeout=60)
        try:
            folder.create_text(name, content)
        except FileExistsError:
            return None
        return content

    names = [f"{n:03d}.json" for n in range(100)]
    contents = [str(n) for n in range(NUM_WRITERS)]
    with ThreadPoolExecutor(NUM_WRITERS) as pool:
        for name in names:
            created = list(
                filter(None, pool.map(try_create, [name] * NUM_WRITERS, contents))
            )
            assert created == [folder.read_text(name)]
    assert folder.names() == names


def test_second_writer_is_rejected_without_hard_link_support(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with patch.object(os, "link", side_effect=PermissionError):
        folder.create_text("version.json", "first")
        with pytest.raises(FileExistsError):
            folder.create_text("version.json", "second")
    assert folder.read_text("version.json") == "first"
    assert folder.names() == ["version.json"]
