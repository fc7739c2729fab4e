"""Synthetic archives and bundles for tests."""

import gzip
import io
import tarfile

_RECORDS = [
    b"%d,%d,%s\n" % (n, n % 8, b"big" if n % 8 > 3 else b"small") for n in range(40)
]

VALID_BUNDLE = {
    "data/train.csv": b"id,size,label\n" + b"".join(_RECORDS),
    "data/test.csv": b'id,size\n"a,1",0\nb,7\n',
    "data/sample_submission.csv": b"id,label,note\n1,big,x\n2,big,y\n3,big,z\n",
}
VALID_SUBMISSION = 'id,label,note\n"a,1",small,x\nb,big,y\n3,big,z\n'


def pack(members, compressed=True):
    """Build a tar archive from (path, content) pairs, treating str content as a symlink target."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for path, content in members:
            info = tarfile.TarInfo(path)
            if isinstance(content, str):
                info.type, info.linkname, content = tarfile.SYMTYPE, content, b""
            info.size = len(content)
            archive.addfile(info, io.BytesIO(content))
    return gzip.compress(buffer.getvalue()) if compressed else buffer.getvalue()
