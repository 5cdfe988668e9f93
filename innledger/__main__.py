import sys

from innledger.cli import main

sys.exit(main())
