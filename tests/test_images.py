import pytest

from vulnlake.operators import images as ops
from vulnlake.plans import images as jobs

from .oracle import assert_same_rows

LAYER_COLS = ("archive string, image_pos int, image_name string, layer_pos int, layer_digest string, "
              "member_pos int, path string, kind string, size long, content string")

APK = "C:Q1=\nP:musl\nV:1.2.4-r2\n\nP: busybox \nV:1.36.1-r5\n\nP:musl\nV:1.2.4-r2\n\nP:no-version\n"
DPKG = ("Package: bash\nStatus: install ok installed\nVersion: 5.2-1\n\n"
        "Package: gone\nStatus: deinstall ok config-files\nVersion: 1.0\n\n"
        "Package: zlib1g\nStatus: install ok installed\nVersion: 1:1.2.13\n")


@pytest.fixture(scope="module")
def layers(spark):
    a = "a.tar.zst"
    rows = [
        # image 0: two layers; later layer overrides files; odd paths
        (a, 0, "reg/x:1", 0, "sha256:l0", 0, "etc", "dir", 0, None),
        (a, 0, "reg/x:1", 0, "sha256:l0", 1, "./etc/passwd", "file", 10, None),
        (a, 0, "reg/x:1", 0, "sha256:l0", 2, "lib/apk/db/installed", "file", 5, "P:old\nV:0.1\n"),
        (a, 0, "reg/x:1", 0, "sha256:l0", 3, "../escape.txt", "file", 1, None),
        (a, 0, "reg/x:1", 0, "sha256:l0", 4, "/usr//bin/./sh", "file", 7, None),
        (a, 0, "reg/x:1", 0, "sha256:l0", 5, "usr/link", "symlink", 0, None),
        (a, 0, "reg/x:1", 1, "sha256:l1", 0, "etc/passwd", "file", 11, None),
        (a, 0, "reg/x:1", 1, "sha256:l1", 1, "/lib/apk/db/x/../installed", "file", 90, APK),
        (a, 0, "reg/x:1", 1, "sha256:l1", 2, "etc/.wh.passwd", "file", 0, None),
        (a, 0, "reg/x:1", 1, "sha256:l1", 3, "a/../../b", "file", 0, None),
        # image 1: same name as a signature entry
        (a, 1, "reg/x:sha256-abc.sig", 0, "sha256:s", 0, "sig", "file", 3, None),
        # image 2 of another archive: dpkg database, written twice in one layer
        ("b.tar", 0, "reg/y:2", 0, "sha256:m0", 0, "var/lib/dpkg/status", "file", 1, "Package: early\n"),
        ("b.tar", 0, "reg/y:2", 0, "sha256:m0", 1, "var/lib/dpkg/status", "file", 2, DPKG),
    ]
    return spark.createDataFrame(rows, LAYER_COLS)


def test_overlay_last_write_wins(layers):
    got = {(r.archive, r.image_pos, r.path): (r.kind, r.size, r.layer_pos)
           for r in ops.overlay_rootfs(layers).collect()}
    assert got[("a.tar.zst", 0, "etc/passwd")] == ("file", 11, 1)
    assert got[("a.tar.zst", 0, "usr/bin/sh")] == ("file", 7, 0)
    assert got[("a.tar.zst", 0, "lib/apk/db/installed")] == ("file", 90, 1)
    assert got[("a.tar.zst", 0, "etc/.wh.passwd")] == ("file", 0, 1)
    assert ("a.tar.zst", 0, "usr/link") not in got
    assert not any(p in ("escape.txt", "b", "../escape.txt") for _, _, p in got)
    assert got[("b.tar", 0, "var/lib/dpkg/status")] == ("file", 2, 0)


def test_unsafe_members(layers):
    got = {(r.path, r.min_depth) for r in ops.unsafe_archive_members(layers).collect()}
    assert got == {("../escape.txt", -1), ("a/../../b", -1)}


def test_scannable_images_and_slug(layers):
    got = {tuple(r) for r in ops.scannable_images(layers).collect()}
    assert got == {("a.tar.zst", 0, "reg/x:1", "reg-x_1"), ("b.tar", 0, "reg/y:2", "reg-y_2")}


def test_image_layers(layers):
    got = {(r.archive, r.image_pos, r.layer_pos): (r.members, r.bytes) for r in ops.image_layers(layers).collect()}
    assert got[("a.tar.zst", 0, 0)] == (6, 23)
    assert got[("a.tar.zst", 0, 1)] == (4, 101)


def test_rootfs_components(layers):
    got = {(r.archive, r.ecosystem, r.pkg_name, r.installed_version): r.n
           for r in ops.rootfs_components(layers).collect()}
    assert got == {
        ("a.tar.zst", "alpine", "musl", "1.2.4-r2"): 2,
        ("a.tar.zst", "alpine", "busybox", "1.36.1-r5"): 1,
        ("b.tar", "debian", "bash", "5.2-1"): 1,
        ("b.tar", "debian", "zlib1g", "1:1.2.13"): 1,
    }


@pytest.mark.parametrize("name", ["image_layers", "scannable_images", "unsafe_archive_members",
                                  "overlay_rootfs", "rootfs_components"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, folder)
    n = assert_same_rows(df, folder, getattr(jobs, name.upper() + "_SQL"))
    if name in ("image_layers", "overlay_rootfs", "rootfs_components"):
        assert n > 0
