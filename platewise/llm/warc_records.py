"""WARC 1.1 (ISO 28500) records for fetched pages, one gzip member per record, and their index lines."""

import base64
import json
import re
import uuid
import zlib
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_UNSAFE = re.compile(r"[^\x21-\x7e]+")
_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)(?:\?([^#]*))?"
)


def target_uri(url: str | None) -> str:
    """Make a URL header-safe by percent-encoding all but visible ASCII. A missing URL becomes ``about:blank``."""
    return _UNSAFE.sub(lambda match: quote(match[0], safe=""), url or "about:blank")


def url_key(url: str | None) -> str:
    """The sort-friendly form of a URL, such as ``org,example)/a?x=1&y=2``, which its variants share."""
    host, port, path, query = _URL.match(target_uri(url).lower()).groups("")
    labels = reversed(host.removeprefix("www.").strip(".").split("."))
    sorted_query = "&".join(sorted(query.split("&")))
    return f"{','.join(labels)}{'' if port in (':80', ':443') else port}){path or '/'}{'?' * bool(query)}{sorted_query}"


def encode_record(
    capture: dict, original: dict | None, digest: str, payload: bytes, level: int
) -> bytes:
    """Encode a gzipped response record, or a revisit record without the payload if ``original`` is given."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": target_uri(capture["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if capture["page_id"] is not None:
        headers["WARC-Page-ID"] = capture["page_id"]
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, digest)
        headers["WARC-Refers-To-Target-URI"] = target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = original["date"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if original else payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block),
        level,
        _GZIP_WBITS,
    )


def decode_record(member: bytes) -> dict:
    """Parse a record written by ``encode_record``. The payload is None for revisit records."""
    header_bytes, _, body = zlib.decompress(member, _GZIP_WBITS).partition(b"\r\n\r\n")
    version, *fields = header_bytes.decode().split("\r\n")
    headers = dict(field.split(": ", 1) for field in fields)
    if (
        not version.startswith("WARC/")
        or len(body) != int(headers["Content-Length"]) + 4
    ):
        raise ValueError("Not a whole WARC record.")
    is_response = headers["WARC-Type"] == "response"
    return {
        "page_id": int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload": body[body.index(b"\r\n\r\n") + 4 : -4] if is_response else None,
    }


def format_index_line(capture: dict, **location: object) -> bytes:
    """Format a CDXJ-style line. Keys have no character below ``!``, so lines sort by URL key, then timestamp."""
    timestamp = re.sub(r"\D", "", capture["date"])
    return f"{url_key(capture['url'])} {timestamp} {json.dumps({'url': capture['url'], **location})}".encode()


def _record_id(capture: dict, digest: str) -> str:
    name = f"{capture['url']} {capture['date']} {capture['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
