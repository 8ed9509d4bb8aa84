from spoolway.cli import main

main()
