"""HTTP clients for ``Service``.

Secrets are referenced by name: ``secret_headers`` maps each header to the environment variable that
holds its value on the executors, so API keys never appear in query plans or event logs.
"""

import json
import os
import urllib.request
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit

from placemill.services.calls import Reply

# Sample with enough randomness that retrying a prompt produces a different response.
SAMPLING_PARAMS = {"temperature": 0.7, "top_p": 0.9}


@dataclass(frozen=True)
class Endpoint:
    url: str = ""
    secret_headers: dict[str, str] = field(default_factory=dict)
    timeout: float = 60.0
    model: str | None = None

    def get_page(self, request: dict) -> Reply:
        return self._send(request["url"])

    def look_up_contacts(self, request: dict) -> Reply:
        return self._send(f"{self.url}?{urlencode({'website': request['website']})}")

    def translate(self, request: dict) -> Reply:
        """Request an English translation. Expects a JSON response with ``translatedText``."""
        return self._send(
            self.url, {"q": request["clean_name"], "source": "auto", "target": "en"}
        )

    def complete_chat(self, request: dict) -> Reply:
        """Send a request in the common chat-completions format."""
        payload = {
            "model": self.model,
            "messages": [{"role": "user", "content": request["prompt"]}],
            "max_tokens": request["max_tokens"],
            **SAMPLING_PARAMS,
        }
        return self._send(self.url, payload)

    def _send(self, url: str, payload: dict | None = None) -> Reply:
        headers = {
            name: os.environ[env_var] for name, env_var in self.secret_headers.items()
        }
        try:
            # Page URLs come from scraped data, so restrict the scheme to prevent local file access.
            if urlsplit(url).scheme not in ("http", "https"):
                raise ValueError("not a web address")
            request = urllib.request.Request(url)
            if payload is not None:
                request.data = json.dumps(payload).encode()
                request.add_header("Content-Type", "application/json")
            for name, value in headers.items():
                request.add_unredirected_header(name, value)
            with _open(request, self.timeout) as response:
                return response.status, response.read().decode(errors="replace")
        except (HTTPException, ValueError) as error:
            raise OSError(f"{url}: {type(error).__name__}") from error


def _open(request: urllib.request.Request, timeout: float):
    """Send the request and return the response, even if it has an HTTP error status."""
    try:
        return urllib.request.urlopen(request, timeout=timeout)
    except HTTPError as error_response:
        return error_response
