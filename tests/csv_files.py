"""Helpers for building small synthetic CSV exports in tests."""

from vouchmark.sources.schemas import SOURCE_TABLES

HEADERS = {
    name: ",".join(spec.exported_columns) for name, spec in SOURCE_TABLES.items()
}


def write_files(base_dir, files, line_end="\n"):
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    return str(base_dir)


def make_referral_line(referral_id, name="x", status=1):
    return f"2024-05-10T03:00:00.25Z,{referral_id},,{name},,1,Lead,,t,NA,{status}"
